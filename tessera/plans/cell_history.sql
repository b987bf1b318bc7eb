-- Each cell's distinct documents in time order with the previous value.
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
docs AS (SELECT DISTINCT kind, doc_id, customer_id, product_id, signal_id, signal_value, ts FROM complete),
ordered AS (
  SELECT *, CAST(row_number() OVER w AS INTEGER) AS seq, lag(signal_value) OVER w AS previous_value
  FROM docs
  WINDOW w AS (PARTITION BY kind, customer_id, product_id, signal_id
               ORDER BY ts ASC NULLS LAST, signal_value ASC NULLS LAST, doc_id ASC)
)
SELECT kind, customer_id, product_id, signal_id, doc_id, ts, signal_value, seq, previous_value,
       seq > 1 AND signal_value IS DISTINCT FROM previous_value AS changed
FROM ordered
