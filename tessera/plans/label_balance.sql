-- Class balance of resolved labels per label id, null as its own class.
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
counts AS (
  SELECT signal_id AS label_id, signal_value AS label_value, count(*) AS cells
  FROM earliest WHERE kind = 'label' GROUP BY signal_id, signal_value
)
SELECT label_id, label_value, cells, cells / sum(cells) OVER (PARTITION BY label_id) AS share FROM counts
