-- Per kind and signal id: documents, value range, time range, null timestamps.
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
docs AS (SELECT DISTINCT kind, doc_id, signal_id, signal_value, ts FROM sig WHERE signal_id IS NOT NULL)
SELECT kind, signal_id, count(*) AS documents, min(signal_value) AS min_value, max(signal_value) AS max_value,
       min(ts) AS first_ts, max(ts) AS last_ts, count(*) FILTER (WHERE ts IS NULL) AS null_timestamps
FROM docs GROUP BY kind, signal_id
