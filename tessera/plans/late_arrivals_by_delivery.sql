WITH firsts AS (
    SELECT kind, document_id AS doc_id, min(observed_at) AS observed_at, min(arrived_at) AS arrived_at
    FROM signal_delivery GROUP BY ALL
),
runs AS (
    SELECT kind, arrived_at, max(max(observed_at)) OVER (
        PARTITION BY kind ORDER BY arrived_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS newest_before
    FROM signal_delivery GROUP BY kind, arrived_at
)
SELECT kind, doc_id, observed_at, arrived_at, newest_before,
    (epoch_us(newest_before) - epoch_us(observed_at)) / 3600000000.0 AS late_hours
FROM firsts JOIN runs USING (kind, arrived_at)
WHERE epoch_us(newest_before) - epoch_us(observed_at) > 6 * 3600000000
