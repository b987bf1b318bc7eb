-- Feature records of features 110-112 observed in April 2026 (UTC).
SELECT _id AS doc_id, customer_id, product_id, feature_id, feature_value, "timestamp" AS ts
FROM feature_signals
WHERE feature_id IN (110, 111, 112)
  AND "timestamp" >= TIMESTAMPTZ '2026-04-01 00:00:00+00' AND "timestamp" < TIMESTAMPTZ '2026-05-01 00:00:00+00'
