-- Every cell with its most recent value and that record's timestamp.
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
SELECT kind, customer_id, product_id, signal_id, signal_value, ts AS last_ts FROM (
  SELECT *, row_number() OVER (PARTITION BY kind, customer_id, product_id, signal_id
                               ORDER BY ts DESC NULLS LAST, signal_value DESC NULLS LAST) AS rn
  FROM complete) WHERE rn = 1
