-- Counts and sums of both sides by unit, currency and month.
WITH invoices AS (
    SELECT * FROM erp_invoices WHERE invoice_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY row_id DESC) = 1
), records AS (
    SELECT NULL AS target_id, org_code, invoice_date, currency, amount FROM invoices
    UNION ALL
    SELECT DISTINCT target_id, org_code, invoice_date, currency, amount FROM target_invoices
), books AS (
    SELECT target_id IS NULL AS sent, * REPLACE (
        upper(regexp_replace(currency, '^[\s\v\pZ\x1c-\x1f\x85]+|[\s\v\pZ\x1c-\x1f\x85]+$', '', 'g')) AS currency)
    FROM records
)
SELECT org_code, currency, date_trunc('month', invoice_date)::DATE AS invoice_month,
       count(*) FILTER (sent) AS source_count, count(target_id) AS target_count,
       coalesce(sum(amount) FILTER (sent), 0)::DECIMAL(38, 2) AS source_total,
       coalesce(sum(amount) FILTER (NOT sent), 0)::DECIMAL(38, 2) AS target_total,
       target_total - source_total AS difference, abs(difference) <= 0.01 AS is_balanced
FROM books GROUP BY 1, 2, 3
