-- The bridge from each supplier's source total to its target total.
WITH invoices AS (
    SELECT * FROM erp_invoices WHERE invoice_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY row_id DESC) = 1
), records AS (
    SELECT NULL AS target_id, vendor_id, invoice_id, currency, amount FROM invoices
    UNION ALL
    SELECT DISTINCT target_id, vendor_id, invoice_id, currency, amount FROM target_invoices
), books AS (
    SELECT target_id IS NULL AS sent, * REPLACE (
        upper(regexp_replace(currency, '^[\s\v\pZ\x1c-\x1f\x85]+|[\s\v\pZ\x1c-\x1f\x85]+$', '', 'g')) AS currency)
    FROM records
), matched AS (
    SELECT *, bool_or(sent) OVER w AS in_source, max(target_id) OVER w AS match_id
    FROM books WINDOW w AS (PARTITION BY vendor_id, currency, invoice_id)
)
SELECT vendor_id, currency, coalesce(sum(amount) FILTER (sent), 0)::DECIMAL(38, 2) AS source_total,
       coalesce(sum(amount) FILTER (match_id IS NULL), 0)::DECIMAL(38, 2) AS missing_amount,
       coalesce(sum(amount) FILTER (NOT in_source), 0)::DECIMAL(38, 2) AS unexpected_amount,
       coalesce(sum(amount) FILTER (in_source AND target_id < match_id), 0)::DECIMAL(38, 2) AS doubled_amount,
       coalesce(sum(amount) FILTER (in_source AND target_id = match_id), 0)::DECIMAL(38, 2)
           - coalesce(sum(amount) FILTER (sent AND match_id IS NOT NULL), 0)::DECIMAL(38, 2) AS changed_amount,
       coalesce(sum(amount) FILTER (NOT sent), 0)::DECIMAL(38, 2) AS target_total
FROM matched GROUP BY vendor_id, currency
