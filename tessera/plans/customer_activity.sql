-- Per customer: distinct products and cells across kinds and the time span.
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
per AS (
  SELECT customer_id AS cn, count(DISTINCT product_id) AS products,
         count(DISTINCT (kind, product_id, signal_id)) AS cells, min(ts) AS first_ts, max(ts) AS last_ts
  FROM complete GROUP BY customer_id
)
SELECT c.customer_id, coalesce(per.products, 0) AS products, coalesce(per.cells, 0) AS cells,
       per.first_ts, per.last_ts
FROM customers c LEFT JOIN per ON per.cn = c.n
