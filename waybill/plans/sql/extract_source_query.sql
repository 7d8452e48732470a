-- The invoice rows of suppliers that were ever active.
SELECT row_id, invoice_id, vendor_id, invoice_num, currency, amount, invoice_date, last_update_date
FROM erp_invoices i
WHERE EXISTS (SELECT 1 FROM erp_suppliers s WHERE s.vendor_id = i.vendor_id AND s.status = 'A')
