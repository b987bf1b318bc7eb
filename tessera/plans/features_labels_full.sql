-- Pairs present in either pivot, side by side.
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
earliest AS (
  SELECT kind, customer_id, product_id, signal_id, signal_value FROM (
    SELECT *, row_number() OVER (PARTITION BY kind, customer_id, product_id, signal_id
                                 ORDER BY ts ASC NULLS LAST, signal_value ASC NULLS LAST) AS rn
    FROM complete) WHERE rn = 1
),
feature_wide AS (
  SELECT customer_id, product_id,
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
         max(signal_value) FILTER (WHERE kind || '_' || CAST(signal_id AS VARCHAR) = 'feature_139') AS feature_139
  FROM earliest WHERE kind = 'feature' AND signal_id BETWEEN 110 AND 139
  GROUP BY customer_id, product_id
),
label_wide AS (
  SELECT customer_id, product_id,
         max(signal_value) FILTER (WHERE kind || '_' || CAST(signal_id AS VARCHAR) = 'label_310') AS label_310,
         max(signal_value) FILTER (WHERE kind || '_' || CAST(signal_id AS VARCHAR) = 'label_311') AS label_311
  FROM earliest WHERE kind = 'label' AND signal_id BETWEEN 310 AND 311
  GROUP BY customer_id, product_id
)
SELECT coalesce(f.customer_id, l.customer_id) AS customer_id, coalesce(f.product_id, l.product_id) AS product_id,
       f.feature_110, f.feature_111, f.feature_112, f.feature_113, f.feature_114, f.feature_115, f.feature_116, f.feature_117, f.feature_118, f.feature_119, f.feature_120, f.feature_121, f.feature_122, f.feature_123, f.feature_124, f.feature_125, f.feature_126, f.feature_127, f.feature_128, f.feature_129, f.feature_130, f.feature_131, f.feature_132, f.feature_133, f.feature_134, f.feature_135, f.feature_136, f.feature_137, f.feature_138, f.feature_139, l.label_310, l.label_311
FROM feature_wide f FULL JOIN label_wide l ON f.customer_id = l.customer_id AND f.product_id = l.product_id
