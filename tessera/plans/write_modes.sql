-- Rows read back after each save mode applied in turn to one folder of customers.
WITH n AS (SELECT count(*) AS c FROM retail_customer)
SELECT step, mode, CAST(copies * c AS BIGINT) AS row_count, failed
FROM (VALUES (1, 'overwrite', 1, false), (2, 'append', 2, false), (3, 'ignore', 2, false),
             (4, 'error', 2, true), (5, 'errorifexists', 2, true), (6, 'overwrite', 1, false))
     t(step, mode, copies, failed), n
