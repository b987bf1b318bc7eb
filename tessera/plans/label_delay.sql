-- Hours from a pair's first feature record to its first label record.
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
firsts AS (
  SELECT customer_id, product_id,
         min(ts) FILTER (WHERE kind = 'feature') AS first_feature_ts,
         min(ts) FILTER (WHERE kind = 'label') AS first_label_ts
  FROM complete WHERE ts IS NOT NULL GROUP BY customer_id, product_id
)
SELECT customer_id, product_id, first_feature_ts, first_label_ts,
       (epoch_us(first_label_ts) - epoch_us(first_feature_ts)) / 3600000000.0 AS delay_hours
FROM firsts WHERE first_feature_ts IS NOT NULL AND first_label_ts IS NOT NULL
