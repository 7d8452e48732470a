-- Each supplier's invoice numbers that came under several ids.
SELECT vendor_id,
       lower(regexp_replace(invoice_num, '^[\s\v\pZ\x1c-\x1f\x85]+|[\s\v\pZ\x1c-\x1f\x85]+$', '', 'g')) AS match_num,
       count(DISTINCT invoice_id) AS invoices, min(invoice_id) AS first_invoice_id, max(invoice_id) AS last_invoice_id,
       max(last_update_date) AS last_update
FROM erp_invoices WHERE invoice_id IS NOT NULL AND vendor_id IS NOT NULL AND match_num <> ''
GROUP BY vendor_id, match_num HAVING invoices > 1
