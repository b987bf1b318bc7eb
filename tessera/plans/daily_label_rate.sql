-- Per UTC day: purchase-label documents, positives and rate.
WITH docs AS (SELECT DISTINCT _id, label_value, "timestamp" AS ts FROM label_signals
              WHERE label_id = 310 AND "timestamp" IS NOT NULL AND label_value IN (0, 1))
SELECT CAST(ts AS DATE) AS day, count(*) AS documents, count(*) FILTER (WHERE label_value = 1) AS positives,
       count(*) FILTER (WHERE label_value = 1) / count(*) AS rate
FROM docs GROUP BY CAST(ts AS DATE)
