-- The fetch requests of the model-design table (a fixed control table), each row and column
-- condition written out as stored; a request missing from the table admits nothing.
WITH sig AS (
  SELECT 'feature' AS kind, _id AS doc_id, record_key, customer_id, product_id, feature_id AS signal_id,
         feature_value AS signal_value, quantity, window_type, "timestamp" AS ts FROM feature_signals
  UNION ALL
  SELECT 'inference', _id, record_key, customer_id, product_id, inference_id, inference_value, quantity,
         NULL, "timestamp" FROM inference_signals
  UNION ALL
  SELECT 'label', _id, record_key, customer_id, product_id, label_id, label_value, quantity, NULL,
         "timestamp" FROM label_signals
),
complete AS (
  SELECT * FROM sig WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND signal_id IS NOT NULL
),
cells AS (
  SELECT kind, customer_id, product_id, signal_id, signal_value FROM (
    SELECT *, row_number() OVER (PARTITION BY kind, customer_id, product_id, signal_id
                                 ORDER BY ts ASC NULLS LAST, signal_value ASC NULLS LAST) AS rn
    FROM complete) WHERE rn = 1
),
wide AS (
  SELECT customer_id AS cn, product_id AS pn,
         max(signal_value) FILTER (WHERE kind || '_' || CAST(signal_id AS VARCHAR) = 'feature_110') AS feature_110,
         max(signal_value) FILTER (WHERE kind || '_' || CAST(signal_id AS VARCHAR) = 'feature_111') AS feature_111,
         max(signal_value) FILTER (WHERE kind || '_' || CAST(signal_id AS VARCHAR) = 'feature_112') AS feature_112,
         max(signal_value) FILTER (WHERE kind || '_' || CAST(signal_id AS VARCHAR) = 'feature_113') AS feature_113,
         max(signal_value) FILTER (WHERE kind || '_' || CAST(signal_id AS VARCHAR) = 'feature_114') AS feature_114,
         max(signal_value) FILTER (WHERE kind || '_' || CAST(signal_id AS VARCHAR) = 'feature_115') AS feature_115,
         max(signal_value) FILTER (WHERE kind || '_' || CAST(signal_id AS VARCHAR) = 'feature_116') AS feature_116,
         max(signal_value) FILTER (WHERE kind || '_' || CAST(signal_id AS VARCHAR) = 'feature_117') AS feature_117,
         max(signal_value) FILTER (WHERE kind || '_' || CAST(signal_id AS VARCHAR) = 'feature_118') AS feature_118,
         max(signal_value) FILTER (WHERE kind || '_' || CAST(signal_id AS VARCHAR) = 'feature_119') AS feature_119,
         max(signal_value) FILTER (WHERE kind || '_' || CAST(signal_id AS VARCHAR) = 'feature_120') AS feature_120,
         max(signal_value) FILTER (WHERE kind || '_' || CAST(signal_id AS VARCHAR) = 'feature_121') AS feature_121,
         max(signal_value) FILTER (WHERE kind || '_' || CAST(signal_id AS VARCHAR) = 'feature_122') AS feature_122,
         max(signal_value) FILTER (WHERE kind || '_' || CAST(signal_id AS VARCHAR) = 'feature_123') AS feature_123,
         max(signal_value) FILTER (WHERE kind || '_' || CAST(signal_id AS VARCHAR) = 'feature_124') AS feature_124,
         max(signal_value) FILTER (WHERE kind || '_' || CAST(signal_id AS VARCHAR) = 'feature_125') AS feature_125,
         max(signal_value) FILTER (WHERE kind || '_' || CAST(signal_id AS VARCHAR) = 'feature_126') AS feature_126,
         max(signal_value) FILTER (WHERE kind || '_' || CAST(signal_id AS VARCHAR) = 'feature_127') AS feature_127,
         max(signal_value) FILTER (WHERE kind || '_' || CAST(signal_id AS VARCHAR) = 'feature_128') AS feature_128,
         max(signal_value) FILTER (WHERE kind || '_' || CAST(signal_id AS VARCHAR) = 'feature_129') AS feature_129,
         max(signal_value) FILTER (WHERE kind || '_' || CAST(signal_id AS VARCHAR) = 'feature_130') AS feature_130,
         max(signal_value) FILTER (WHERE kind || '_' || CAST(signal_id AS VARCHAR) = 'feature_131') AS feature_131,
         max(signal_value) FILTER (WHERE kind || '_' || CAST(signal_id AS VARCHAR) = 'feature_132') AS feature_132,
         max(signal_value) FILTER (WHERE kind || '_' || CAST(signal_id AS VARCHAR) = 'feature_133') AS feature_133,
         max(signal_value) FILTER (WHERE kind || '_' || CAST(signal_id AS VARCHAR) = 'feature_134') AS feature_134,
         max(signal_value) FILTER (WHERE kind || '_' || CAST(signal_id AS VARCHAR) = 'feature_135') AS feature_135,
         max(signal_value) FILTER (WHERE kind || '_' || CAST(signal_id AS VARCHAR) = 'feature_136') AS feature_136,
         max(signal_value) FILTER (WHERE kind || '_' || CAST(signal_id AS VARCHAR) = 'feature_137') AS feature_137,
         max(signal_value) FILTER (WHERE kind || '_' || CAST(signal_id AS VARCHAR) = 'feature_138') AS feature_138,
         max(signal_value) FILTER (WHERE kind || '_' || CAST(signal_id AS VARCHAR) = 'feature_139') AS feature_139,
         max(signal_value) FILTER (WHERE kind || '_' || CAST(signal_id AS VARCHAR) = 'inference_210') AS inference_210,
         max(signal_value) FILTER (WHERE kind || '_' || CAST(signal_id AS VARCHAR) = 'inference_211') AS inference_211,
         max(signal_value) FILTER (WHERE kind || '_' || CAST(signal_id AS VARCHAR) = 'inference_212') AS inference_212,
         max(signal_value) FILTER (WHERE kind || '_' || CAST(signal_id AS VARCHAR) = 'inference_213') AS inference_213,
         max(signal_value) FILTER (WHERE kind || '_' || CAST(signal_id AS VARCHAR) = 'label_310') AS label_310,
         max(signal_value) FILTER (WHERE kind || '_' || CAST(signal_id AS VARCHAR) = 'label_311') AS label_311
  FROM cells WHERE ((kind = 'feature' AND signal_id BETWEEN 110 AND 139)
    OR (kind = 'inference' AND signal_id BETWEEN 210 AND 213)
    OR (kind = 'label' AND signal_id IN (310, 311)))
  GROUP BY customer_id, product_id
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
),
admitted_customers AS (
  SELECT 'customer_product.csv' AS fetch_name, customer_id FROM customers WHERE coalesce(customer_name IS NOT NULL, false)
),
admitted_products AS (
  SELECT 'customer_product.csv' AS fetch_name, product_id FROM products
),
requests AS (SELECT fetch_name FROM model_design)
SELECT c.customer_id, c.customer_name, p.product_id, p.product_name, CAST(w.feature_110 AS VARCHAR) AS feature_110, CAST(w.feature_111 AS VARCHAR) AS feature_111, CAST(w.feature_112 AS VARCHAR) AS feature_112, CAST(w.feature_113 AS VARCHAR) AS feature_113, CAST(w.feature_114 AS VARCHAR) AS feature_114, CAST(w.feature_115 AS VARCHAR) AS feature_115, CAST(w.feature_116 AS VARCHAR) AS feature_116, CAST(w.feature_117 AS VARCHAR) AS feature_117, CAST(w.feature_118 AS VARCHAR) AS feature_118, CAST(w.feature_119 AS VARCHAR) AS feature_119, CAST(w.feature_120 AS VARCHAR) AS feature_120, CAST(w.feature_121 AS VARCHAR) AS feature_121, CAST(w.feature_122 AS VARCHAR) AS feature_122, CAST(w.feature_123 AS VARCHAR) AS feature_123, CAST(w.feature_124 AS VARCHAR) AS feature_124, CAST(w.feature_125 AS VARCHAR) AS feature_125, CAST(w.feature_126 AS VARCHAR) AS feature_126, CAST(w.feature_127 AS VARCHAR) AS feature_127, CAST(w.feature_128 AS VARCHAR) AS feature_128, CAST(w.feature_129 AS VARCHAR) AS feature_129, CAST(w.feature_130 AS VARCHAR) AS feature_130, CAST(w.feature_131 AS VARCHAR) AS feature_131, CAST(w.feature_132 AS VARCHAR) AS feature_132, CAST(w.feature_133 AS VARCHAR) AS feature_133, CAST(w.feature_134 AS VARCHAR) AS feature_134, CAST(w.feature_135 AS VARCHAR) AS feature_135, CAST(w.feature_136 AS VARCHAR) AS feature_136, CAST(w.feature_137 AS VARCHAR) AS feature_137, CAST(w.feature_138 AS VARCHAR) AS feature_138, CAST(w.feature_139 AS VARCHAR) AS feature_139, CAST(w.inference_210 AS VARCHAR) AS inference_210, CAST(w.inference_211 AS VARCHAR) AS inference_211, CAST(w.inference_212 AS VARCHAR) AS inference_212, CAST(w.inference_213 AS VARCHAR) AS inference_213, CAST(w.label_310 AS VARCHAR) AS label_310, CAST(w.label_311 AS VARCHAR) AS label_311
FROM wide w JOIN customers c ON c.n = w.cn JOIN products p ON p.n = w.pn
JOIN admitted_customers a ON a.customer_id = c.customer_id
JOIN admitted_products b ON b.product_id = p.product_id AND b.fetch_name = a.fetch_name
JOIN requests r ON r.fetch_name = a.fetch_name
WHERE w.feature_110 IS NOT NULL OR w.feature_111 IS NOT NULL OR w.feature_112 IS NOT NULL OR w.feature_113 IS NOT NULL OR w.feature_114 IS NOT NULL OR w.feature_115 IS NOT NULL OR w.feature_116 IS NOT NULL OR w.feature_117 IS NOT NULL OR w.feature_118 IS NOT NULL OR w.feature_119 IS NOT NULL OR w.feature_120 IS NOT NULL OR w.feature_121 IS NOT NULL OR w.feature_122 IS NOT NULL OR w.feature_123 IS NOT NULL OR w.feature_124 IS NOT NULL OR w.feature_125 IS NOT NULL OR w.feature_126 IS NOT NULL OR w.feature_127 IS NOT NULL OR w.feature_128 IS NOT NULL OR w.feature_129 IS NOT NULL OR w.feature_130 IS NOT NULL OR w.feature_131 IS NOT NULL OR w.feature_132 IS NOT NULL OR w.feature_133 IS NOT NULL OR w.feature_134 IS NOT NULL OR w.feature_135 IS NOT NULL OR w.feature_136 IS NOT NULL OR w.feature_137 IS NOT NULL OR w.feature_138 IS NOT NULL OR w.feature_139 IS NOT NULL OR w.inference_210 IS NOT NULL OR w.inference_211 IS NOT NULL OR w.inference_212 IS NOT NULL OR w.inference_213 IS NOT NULL OR w.label_310 IS NOT NULL OR w.label_311 IS NOT NULL
