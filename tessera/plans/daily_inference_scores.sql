-- Per inference id and UTC day: documents, null values, mean and sample deviation.
WITH docs AS (SELECT DISTINCT _id, inference_id, inference_value, "timestamp" AS ts FROM inference_signals
              WHERE inference_id IS NOT NULL AND "timestamp" IS NOT NULL)
SELECT inference_id, CAST(ts AS DATE) AS day, count(*) AS documents,
       count(*) FILTER (WHERE inference_value IS NULL) AS null_values,
       avg(inference_value) AS mean, stddev_samp(inference_value) AS stddev
FROM docs GROUP BY inference_id, CAST(ts AS DATE)
