-- Per product: customers with features, labelled customers and positives.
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
earliest AS (
  SELECT kind, customer_id, product_id, signal_id, signal_value FROM (
    SELECT *, row_number() OVER (PARTITION BY kind, customer_id, product_id, signal_id
                                 ORDER BY ts ASC NULLS LAST, signal_value ASC NULLS LAST) AS rn
    FROM complete) WHERE rn = 1
),
label_cells AS (
  SELECT customer_id, product_id, signal_value AS label FROM earliest
  WHERE kind = 'label' AND signal_id = 310 AND signal_value IS NOT NULL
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
fc AS (SELECT product_id AS pn, count(DISTINCT customer_id) AS feature_customers FROM complete
       WHERE kind = 'feature' GROUP BY product_id),
lc AS (SELECT product_id AS pn, count(*) AS labelled_customers, count(*) FILTER (WHERE label = 1) AS positives
       FROM label_cells GROUP BY product_id)
SELECT p.product_id, coalesce(fc.feature_customers, 0) AS feature_customers,
       coalesce(lc.labelled_customers, 0) AS labelled_customers, coalesce(lc.positives, 0) AS positives,
       CASE WHEN lc.labelled_customers > 0 THEN lc.positives / lc.labelled_customers END AS positive_rate
FROM products p LEFT JOIN fc ON fc.pn = p.n LEFT JOIN lc ON lc.pn = p.n
