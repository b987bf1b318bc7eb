-- Every signal id per kind, its column name and position, and the data behind it.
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
docs AS (SELECT DISTINCT kind, doc_id, customer_id, product_id, signal_id, signal_value FROM sig
         WHERE signal_id IS NOT NULL),
per_id AS (
  SELECT kind, signal_id, kind || '_' || CAST(signal_id AS VARCHAR) AS column_name, count(*) AS records,
         count(DISTINCT (customer_id, product_id)) FILTER (WHERE customer_id IS NOT NULL AND product_id IS NOT NULL) AS pairs,
         count(*) FILTER (WHERE signal_value IS NULL) AS null_values
  FROM docs GROUP BY kind, signal_id
)
SELECT kind, signal_id, column_name,
       CAST(row_number() OVER (PARTITION BY kind ORDER BY column_name) AS INTEGER) AS position,
       records, pairs, null_values
FROM per_id
