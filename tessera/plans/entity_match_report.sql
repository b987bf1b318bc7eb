-- Per kind: documents, null keys, matched documents and orphans.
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
docs AS (SELECT DISTINCT kind, doc_id, customer_id, product_id FROM sig),
flagged AS (
  SELECT d.*, EXISTS (SELECT 1 FROM customers c WHERE c.n = d.customer_id) AS ck,
              EXISTS (SELECT 1 FROM products p WHERE p.n = d.product_id) AS pk
  FROM docs d
)
SELECT kind, count(*) AS documents,
       count(*) FILTER (WHERE customer_id IS NULL OR product_id IS NULL) AS null_keys,
       count(*) FILTER (WHERE ck AND pk) AS matched,
       count(*) FILTER (WHERE customer_id IS NOT NULL AND NOT ck) AS customer_orphans,
       count(*) FILTER (WHERE product_id IS NOT NULL AND NOT pk) AS product_orphans
FROM flagged GROUP BY kind
