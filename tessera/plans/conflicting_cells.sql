-- Cells whose records carry at least two distinct non-null values.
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
)
SELECT kind, customer_id, product_id, signal_id, count(DISTINCT signal_value) AS distinct_values,
       min(signal_value) AS min_value, max(signal_value) AS max_value, min(ts) AS first_ts, max(ts) AS last_ts
FROM complete GROUP BY kind, customer_id, product_id, signal_id
HAVING count(DISTINCT signal_value) >= 2
