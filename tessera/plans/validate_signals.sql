-- Every stored signal row with the first failing check, 'ok', or 'repeated' for later copies.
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
flagged AS (
  SELECT s.*, row_number() OVER (PARTITION BY kind, doc_id) AS copy_no,
         EXISTS (SELECT 1 FROM customers c WHERE c.n = s.customer_id) AS ck,
         EXISTS (SELECT 1 FROM products p WHERE p.n = s.product_id) AS pk
  FROM sig s
)
SELECT kind, doc_id,
  CASE WHEN copy_no > 1 THEN 'repeated'
       WHEN customer_id IS NULL THEN 'null_customer'
       WHEN product_id IS NULL THEN 'null_product'
       WHEN signal_id IS NULL THEN 'null_id'
       WHEN signal_value IS NULL THEN 'null_value'
       WHEN ts IS NULL THEN 'null_timestamp'
       WHEN NOT ((kind = 'feature' AND signal_id BETWEEN 110 AND 139)
    OR (kind = 'inference' AND signal_id BETWEEN 210 AND 213)
    OR (kind = 'label' AND signal_id IN (310, 311))) THEN 'unknown_id'
       WHEN NOT (ck AND pk) THEN 'orphan'
       ELSE 'ok' END AS reason
FROM flagged
