-- Current invoices that share their supplier and number with another.
WITH invoices AS (
    SELECT * FROM erp_invoices WHERE invoice_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY row_id DESC) = 1
)
SELECT invoice_id, vendor_id, invoice_num, amount, count(*) OVER w AS group_size,
       min(invoice_id) OVER w AS first_invoice_id
FROM invoices WINDOW w AS (PARTITION BY vendor_id, invoice_num) QUALIFY group_size > 1
