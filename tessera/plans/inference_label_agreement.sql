-- Stored inference scores evaluated against purchase labels.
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
  SELECT e.signal_id AS inference_id, e.signal_value AS score, l.label
  FROM earliest e JOIN label_cells l USING (customer_id, product_id)
  WHERE e.kind = 'inference' AND e.signal_id BETWEEN 210 AND 213 AND e.signal_value IS NOT NULL
    AND l.label IN (0, 1)
),
auc AS (
  SELECT p.inference_id,
         (count(*) FILTER (WHERE p.score > n.score) + 0.5 * count(*) FILTER (WHERE p.score = n.score))
           / (count(*)) AS auc
  FROM joined p JOIN joined n ON p.inference_id = n.inference_id AND p.label = 1 AND n.label = 0
  GROUP BY p.inference_id
)
SELECT j.inference_id, count(*) AS pairs, count(*) FILTER (WHERE label = 1) AS positives,
       avg(score) FILTER (WHERE label = 1) AS mean_score_pos, avg(score) FILTER (WHERE label = 0) AS mean_score_neg,
       avg(CASE WHEN (score >= 500) = (label = 1) THEN 1.0 ELSE 0.0 END) AS accuracy, any_value(a.auc) AS auc
FROM joined j LEFT JOIN auc a USING (inference_id) GROUP BY j.inference_id
