-- The 20 products reached by the most distinct customers, with their share of all pairs.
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
pairs AS (SELECT DISTINCT customer_id, product_id FROM complete),
per_product AS (SELECT product_id AS pn, count(*) AS customers FROM pairs GROUP BY product_id),
ranked AS (
  SELECT p.product_id, p.product_name, pp.customers,
         row_number() OVER (ORDER BY pp.customers DESC, p.product_id ASC) AS rank_no
  FROM per_product pp JOIN products p ON p.n = pp.pn
)
SELECT CAST(rank_no AS INTEGER) AS rank_no, product_id, product_name, customers,
       customers / (SELECT count(*) FROM pairs) AS share
FROM ranked WHERE rank_no <= 20
