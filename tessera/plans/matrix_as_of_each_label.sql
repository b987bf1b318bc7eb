-- Every purchase and rating label with the pair's latest features and inferences up to the label's time.
WITH labels AS (
  SELECT DISTINCT _id AS label_doc_id, customer_id, product_id, label_id, label_value, "timestamp" AS label_at FROM label_signals
  WHERE label_id IN (310, 311) AND customer_id IS NOT NULL AND product_id IS NOT NULL AND label_value IS NOT NULL AND "timestamp" IS NOT NULL
),
signals AS (
  SELECT customer_id, product_id, 'feature_' || feature_id AS name, feature_value AS signal_value, "timestamp" AS ts FROM feature_signals
  UNION ALL
  SELECT customer_id, product_id, 'inference_' || inference_id, inference_value, "timestamp" FROM inference_signals
),
seen AS (
  SELECT label_doc_id, name, signal_value,
         row_number() OVER (PARTITION BY label_doc_id, name ORDER BY ts DESC, signal_value DESC NULLS LAST) AS newest
  FROM labels JOIN signals USING (customer_id, product_id) WHERE ts <= label_at
),
wide AS (
  SELECT label_doc_id,
         max(signal_value) FILTER (WHERE name = 'feature_110') AS feature_110,
         max(signal_value) FILTER (WHERE name = 'feature_111') AS feature_111,
         max(signal_value) FILTER (WHERE name = 'feature_112') AS feature_112,
         max(signal_value) FILTER (WHERE name = 'feature_113') AS feature_113,
         max(signal_value) FILTER (WHERE name = 'feature_114') AS feature_114,
         max(signal_value) FILTER (WHERE name = 'feature_115') AS feature_115,
         max(signal_value) FILTER (WHERE name = 'feature_116') AS feature_116,
         max(signal_value) FILTER (WHERE name = 'feature_117') AS feature_117,
         max(signal_value) FILTER (WHERE name = 'feature_118') AS feature_118,
         max(signal_value) FILTER (WHERE name = 'feature_119') AS feature_119,
         max(signal_value) FILTER (WHERE name = 'feature_120') AS feature_120,
         max(signal_value) FILTER (WHERE name = 'feature_121') AS feature_121,
         max(signal_value) FILTER (WHERE name = 'feature_122') AS feature_122,
         max(signal_value) FILTER (WHERE name = 'feature_123') AS feature_123,
         max(signal_value) FILTER (WHERE name = 'feature_124') AS feature_124,
         max(signal_value) FILTER (WHERE name = 'feature_125') AS feature_125,
         max(signal_value) FILTER (WHERE name = 'feature_126') AS feature_126,
         max(signal_value) FILTER (WHERE name = 'feature_127') AS feature_127,
         max(signal_value) FILTER (WHERE name = 'feature_128') AS feature_128,
         max(signal_value) FILTER (WHERE name = 'feature_129') AS feature_129,
         max(signal_value) FILTER (WHERE name = 'feature_130') AS feature_130,
         max(signal_value) FILTER (WHERE name = 'feature_131') AS feature_131,
         max(signal_value) FILTER (WHERE name = 'feature_132') AS feature_132,
         max(signal_value) FILTER (WHERE name = 'feature_133') AS feature_133,
         max(signal_value) FILTER (WHERE name = 'feature_134') AS feature_134,
         max(signal_value) FILTER (WHERE name = 'feature_135') AS feature_135,
         max(signal_value) FILTER (WHERE name = 'feature_136') AS feature_136,
         max(signal_value) FILTER (WHERE name = 'feature_137') AS feature_137,
         max(signal_value) FILTER (WHERE name = 'feature_138') AS feature_138,
         max(signal_value) FILTER (WHERE name = 'feature_139') AS feature_139,
         max(signal_value) FILTER (WHERE name = 'inference_210') AS inference_210,
         max(signal_value) FILTER (WHERE name = 'inference_211') AS inference_211,
         max(signal_value) FILTER (WHERE name = 'inference_212') AS inference_212,
         max(signal_value) FILTER (WHERE name = 'inference_213') AS inference_213
  FROM seen WHERE newest = 1 GROUP BY label_doc_id
),
customers AS (
  SELECT _key AS customer_id, name AS customer_name,
         TRY_CAST(NULLIF(regexp_extract(_key, '^\s*([+-]?[0-9]+)\s*$', 1), '') AS INTEGER) AS n
  FROM retail_customer
),
products AS (
  SELECT _key AS product_id, name AS product_name,
         TRY_CAST(NULLIF(regexp_extract(_key, '^\s*([+-]?[0-9]+)\s*$', 1), '') AS INTEGER) AS n
  FROM retail_product
)
SELECT l.label_doc_id, c.customer_id, c.customer_name, p.product_id, p.product_name, l.label_id, l.label_value, l.label_at,
       w.* EXCLUDE (label_doc_id)
FROM labels l JOIN customers c ON c.n = l.customer_id JOIN products p ON p.n = l.product_id LEFT JOIN wide w ON w.label_doc_id = l.label_doc_id
