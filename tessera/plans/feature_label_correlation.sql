-- Correlation of each listed feature with the purchase label.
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
joined AS (
  SELECT e.signal_id AS feature_id, CAST(e.signal_value AS DOUBLE) AS x, CAST(l.label AS DOUBLE) AS y
  FROM earliest e JOIN label_cells l USING (customer_id, product_id)
  WHERE e.kind = 'feature' AND e.signal_id BETWEEN 110 AND 139 AND e.signal_value IS NOT NULL
)
SELECT feature_id, count(*) AS pairs,
       CASE WHEN count(*) >= 2 AND min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
FROM joined GROUP BY feature_id
