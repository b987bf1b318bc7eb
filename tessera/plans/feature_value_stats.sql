-- Summary statistics of each listed feature over resolved cells.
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
f AS (SELECT * FROM earliest WHERE kind = 'feature' AND signal_id BETWEEN 110 AND 139)
SELECT signal_id AS feature_id, count(*) AS cells, count(*) FILTER (WHERE signal_value IS NULL) AS null_cells,
       min(signal_value) AS min_value, max(signal_value) AS max_value,
       avg(signal_value) AS mean, stddev_samp(signal_value) AS stddev
FROM f GROUP BY signal_id
