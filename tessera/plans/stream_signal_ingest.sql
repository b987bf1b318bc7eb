-- Each valid signal document once.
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
docs AS (SELECT DISTINCT kind, doc_id, customer_id, product_id, signal_id, signal_value, ts FROM sig)
SELECT kind, doc_id, customer_id, product_id, signal_id, signal_value, ts FROM docs d
WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND signal_id IS NOT NULL AND signal_value IS NOT NULL
  AND ts IS NOT NULL AND ((kind = 'feature' AND signal_id BETWEEN 110 AND 139)
    OR (kind = 'inference' AND signal_id BETWEEN 210 AND 213)
    OR (kind = 'label' AND signal_id IN (310, 311)))
  AND EXISTS (SELECT 1 FROM customers c WHERE c.n = d.customer_id)
  AND EXISTS (SELECT 1 FROM products p WHERE p.n = d.product_id)
