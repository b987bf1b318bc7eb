-- One row per stored document with its number of copies.
WITH sig AS (
  SELECT 'feature' AS kind, _id AS doc_id, record_key, customer_id, product_id, feature_id AS signal_id,
         feature_value AS signal_value, quantity, window_type, "timestamp" AS ts FROM feature_signals
  UNION ALL
  SELECT 'inference', _id, record_key, customer_id, product_id, inference_id, inference_value, quantity,
         NULL, "timestamp" FROM inference_signals
  UNION ALL
  SELECT 'label', _id, record_key, customer_id, product_id, label_id, label_value, quantity, NULL,
         "timestamp" FROM label_signals
)
SELECT kind, doc_id, any_value(customer_id) AS customer_id, any_value(product_id) AS product_id,
       any_value(signal_id) AS signal_id, any_value(signal_value) AS signal_value,
       any_value(quantity) AS quantity, any_value(window_type) AS window_type, any_value(ts) AS ts,
       count(*) AS copies
FROM sig GROUP BY kind, doc_id
