-- The target after each key's newest accepted row has replaced or joined its records.
WITH held AS (
    SELECT * FROM target_invoices WHERE invoice_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY target_id DESC) = 1
), winners AS (
    SELECT * FROM erp_invoices WHERE invoice_id <> 0 AND amount <> 0 AND currency <> ''
    QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY row_id DESC) = 1
)
SELECT w.invoice_id, w.vendor_id, w.invoice_num, w.org_code, w.currency, w.amount, w.invoice_date,
       CASE WHEN h.invoice_id IS NULL THEN 'inserted'
            WHEN (w.vendor_id, w.invoice_num, w.org_code, w.currency, w.amount, w.invoice_date) IS DISTINCT FROM
                 (h.vendor_id, h.invoice_num, h.org_code, h.currency, h.amount, h.invoice_date) THEN 'updated'
            ELSE 'unchanged' END AS merge_action
FROM winners w LEFT JOIN held h ON w.invoice_id = h.invoice_id
UNION ALL
SELECT invoice_id, vendor_id, invoice_num, org_code, currency, amount, invoice_date, 'untouched'
FROM held ANTI JOIN winners USING (invoice_id)
