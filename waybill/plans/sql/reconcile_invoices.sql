-- The source's invoice ids against the target's.
WITH sent AS (
    SELECT DISTINCT invoice_id::VARCHAR AS sent_key FROM erp_invoices WHERE invoice_id IS NOT NULL
), held AS (
    SELECT DISTINCT invoice_id::VARCHAR AS held_key FROM target_invoices WHERE invoice_id IS NOT NULL
)
SELECT count(sent_key) AS source_count, count(held_key) AS actual_count,
       count(*) FILTER (sent_key = held_key) AS loaded_count, 0::BIGINT AS failed_count,
       count(*) - loaded_count AS unmatched_count,
       coalesce(min(sent_key, 50) FILTER (held_key IS NULL), []) AS missing_keys,
       coalesce(min(held_key, 50) FILTER (sent_key IS NULL), []) AS unexpected_keys,
       (SELECT count(*) FROM erp_invoices WHERE invoice_id IS NULL)
           + (SELECT count(*) FROM target_invoices WHERE invoice_id IS NULL) AS null_key_rows,
       CASE WHEN unmatched_count = 0 THEN 'reconciled' WHEN loaded_count > 0 THEN 'partial' ELSE 'failed' END AS status
FROM sent FULL JOIN held ON sent_key = held_key
