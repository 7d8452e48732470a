-- Totals of each unit's current invoices, cut into files of 2000.
WITH invoices AS (
    SELECT * FROM erp_invoices WHERE invoice_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY row_id DESC) = 1
), placed AS (
    SELECT *, (row_number() OVER (PARTITION BY org_code ORDER BY invoice_id) + 1999) // 2000 AS file_no FROM invoices
)
SELECT org_code, file_no, count(*) AS records, min(invoice_id) AS first_invoice_id, max(invoice_id) AS last_invoice_id,
       coalesce(sum(amount), 0)::DECIMAL(38, 2) AS amount_total,
       coalesce(sum(length(description)), 0)::BIGINT AS description_chars
FROM placed GROUP BY org_code, file_no
