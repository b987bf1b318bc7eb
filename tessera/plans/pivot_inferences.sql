-- Inference records pivoted to one row per pair number.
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
inference_wide AS (
  SELECT customer_id, product_id,
         max(signal_value) FILTER (WHERE kind || '_' || CAST(signal_id AS VARCHAR) = 'inference_210') AS inference_210,
         max(signal_value) FILTER (WHERE kind || '_' || CAST(signal_id AS VARCHAR) = 'inference_211') AS inference_211,
         max(signal_value) FILTER (WHERE kind || '_' || CAST(signal_id AS VARCHAR) = 'inference_212') AS inference_212,
         max(signal_value) FILTER (WHERE kind || '_' || CAST(signal_id AS VARCHAR) = 'inference_213') AS inference_213
  FROM earliest WHERE kind = 'inference' AND signal_id BETWEEN 210 AND 213
  GROUP BY customer_id, product_id
)
SELECT * FROM inference_wide
