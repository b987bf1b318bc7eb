-- Each stored feature row with its matching customer and product entities.
WITH customers AS (
  SELECT _key AS customer_id, name AS customer_name,
         TRY_CAST(NULLIF(regexp_extract(_key, '^\s*([+-]?[0-9]+)\s*$', 1), '') AS INTEGER) AS n
  FROM retail_customer
),
products AS (
  SELECT _key AS product_id, name AS product_name,
         TRY_CAST(NULLIF(regexp_extract(_key, '^\s*([+-]?[0-9]+)\s*$', 1), '') AS INTEGER) AS n
  FROM retail_product
)
SELECT f._id AS doc_id, c.customer_id, c.customer_name, p.product_id, p.product_name, f.feature_id,
       f.feature_value, f."timestamp" AS ts
FROM feature_signals f JOIN customers c ON c.n = f.customer_id JOIN products p ON p.n = f.product_id
