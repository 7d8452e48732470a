-- Current invoices whose supplier is unknown or incomplete.
WITH invoices AS (
    SELECT * FROM erp_invoices WHERE invoice_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY row_id DESC) = 1
), suppliers AS (
    SELECT * FROM erp_suppliers WHERE vendor_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY vendor_id ORDER BY row_id DESC) = 1
)
SELECT i.vendor_id, currency,
       CASE WHEN i.vendor_id IS NULL THEN 'no_vendor'
            WHEN s.vendor_id IS NULL THEN 'unknown_supplier'
            WHEN regexp_full_match(coalesce(vendor_name, ''), '[\s\v\pZ\x1c-\x1f\x85]*') THEN 'missing_name'
            WHEN coalesce(tax_id, '') = '' THEN 'missing_tax_id' END AS reason,
       count(*) AS invoices, coalesce(sum(amount), 0)::DECIMAL(38, 2) AS blocked_amount,
       min(invoice_date) AS oldest_invoice_date
FROM invoices i LEFT JOIN suppliers s ON i.vendor_id = s.vendor_id
WHERE reason IS NOT NULL GROUP BY ALL
