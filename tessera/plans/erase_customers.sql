-- Rows of each collection that belong to three customers to be erased.
WITH requested(customer) AS (VALUES (100000007), (100000019), (100000023)),
signals AS (
    SELECT 'feature' AS kind, 'feature_signals' AS table_name, _id, record_key, customer_id FROM feature_signals
    UNION ALL SELECT 'inference', 'inference_signals', _id, record_key, customer_id FROM inference_signals
    UNION ALL SELECT 'label', 'label_signals', _id, record_key, customer_id FROM label_signals
),
record_keys AS (
    SELECT DISTINCT record_key FROM signals WHERE customer_id IN (SELECT customer FROM requested)
),
judged_signals AS (
    SELECT kind, table_name, _id,
        coalesce(customer_id IN (SELECT customer FROM requested), FALSE)
            OR (customer_id IS NULL AND EXISTS (SELECT 1 FROM record_keys k WHERE k.record_key = signals.record_key)) AS erased
    FROM signals
),
entity_keys AS (
    SELECT 'retail_customer' AS table_name, _key AS customer_key FROM retail_customer
    UNION ALL SELECT 'customer_product_edge', regexp_replace(_from, '^.*/', '', 's') FROM customer_product_edge
),
judged AS (
    SELECT table_name, erased FROM judged_signals
    UNION ALL
    SELECT table_name, coalesce(
        regexp_full_match(customer_key, '\s*[+-]?[0-9]+\s*')
            AND TRY_CAST(regexp_extract(customer_key, '[+-]?[0-9]+') AS INTEGER) IN (SELECT customer FROM requested), FALSE)
    FROM entity_keys
    UNION ALL
    SELECT 'signal_delivery', EXISTS (
        SELECT 1 FROM judged_signals s WHERE s.erased AND s.kind = d.kind AND s._id = d.document_id)
    FROM signal_delivery d
)
SELECT t.table_name, count(j.erased) AS rows_before, count(*) FILTER (j.erased) AS rows_erased
FROM (VALUES ('retail_customer'), ('feature_signals'), ('inference_signals'), ('label_signals'),
    ('signal_delivery'), ('customer_product_edge')) t(table_name)
LEFT JOIN judged j USING (table_name)
GROUP BY t.table_name
