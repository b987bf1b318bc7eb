-- Scored pairs whose two weeks after the first score are over and brought no purchase label.
WITH scores AS (
  SELECT customer_id, product_id, "timestamp" AS ts FROM inference_signals
  WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND inference_value IS NOT NULL AND "timestamp" IS NOT NULL
),
labels AS (
  SELECT customer_id, product_id, "timestamp" AS ts FROM label_signals
  WHERE label_id = 310 AND customer_id IS NOT NULL AND product_id IS NOT NULL AND label_value IS NOT NULL AND "timestamp" IS NOT NULL
),
scored AS (SELECT customer_id, product_id, min(ts) AS scored_at FROM scores GROUP BY customer_id, product_id),
newest AS (SELECT max(ts) AS ts FROM (SELECT ts FROM scores UNION ALL SELECT ts FROM labels))
SELECT s.* FROM scored s
WHERE s.scored_at + INTERVAL 336 HOURS < (SELECT ts FROM newest) AND NOT EXISTS (
  SELECT 1 FROM labels l WHERE l.customer_id = s.customer_id AND l.product_id = s.product_id
    AND l.ts BETWEEN s.scored_at AND s.scored_at + INTERVAL 336 HOURS)
