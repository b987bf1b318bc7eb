-- Inference documents joined to purchase-label documents of the same pair within 14 days after.
WITH i AS (
  SELECT DISTINCT _id, customer_id, product_id, inference_id, inference_value, "timestamp" AS ts FROM inference_signals
  WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND inference_id IS NOT NULL AND "timestamp" IS NOT NULL
),
l AS (
  SELECT DISTINCT _id, customer_id, product_id, label_value, "timestamp" AS ts FROM label_signals
  WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND label_id = 310 AND "timestamp" IS NOT NULL
)
SELECT i._id AS inference_doc_id, l._id AS label_doc_id, i.customer_id, i.product_id, i.inference_id,
       i.inference_value, l.label_value, i.ts AS inference_ts, l.ts AS label_ts
FROM i JOIN l ON i.customer_id = l.customer_id AND i.product_id = l.product_id
  AND l.ts >= i.ts AND l.ts <= i.ts + INTERVAL 336 HOURS
