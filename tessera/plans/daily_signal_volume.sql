-- Per kind and UTC day: documents, distinct pairs and distinct cells.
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
docs AS (SELECT DISTINCT kind, doc_id, customer_id, product_id, signal_id, ts FROM sig WHERE ts IS NOT NULL)
SELECT kind, CAST(ts AS DATE) AS day, count(*) AS documents,
       count(DISTINCT (customer_id, product_id)) FILTER (WHERE customer_id IS NOT NULL AND product_id IS NOT NULL) AS pairs,
       count(DISTINCT (customer_id, product_id, signal_id))
         FILTER (WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND signal_id IS NOT NULL) AS cells
FROM docs GROUP BY kind, CAST(ts AS DATE)
