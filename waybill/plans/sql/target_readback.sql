-- The target's record for each extracted invoice row.
WITH held AS (
    SELECT * FROM target_invoices WHERE invoice_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY target_id DESC) = 1
)
SELECT invoice_id, target_id, vendor_id, invoice_num, org_code, currency, amount, invoice_date, stored_at
FROM (SELECT invoice_id FROM erp_invoices) JOIN held USING (invoice_id)
