-- All stored signal rows as one long table.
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
SELECT kind, customer_id, product_id, signal_id, signal_value FROM sig
