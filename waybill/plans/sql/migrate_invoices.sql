-- Control totals per currency once the accepted Gold invoices are upserted into what the target held.
WITH invoices AS (
    SELECT * FROM erp_invoices WHERE invoice_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY row_id DESC) = 1
), suppliers AS (
    SELECT * FROM erp_suppliers WHERE vendor_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY vendor_id ORDER BY row_id DESC) = 1
), held AS (
    SELECT * FROM target_invoices WHERE invoice_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY target_id DESC) = 1
), gold AS (
    SELECT invoice_id, upper(currency) AS currency, amount,
           coalesce(regexp_replace(invoice_num, '^[\s\v\pZ\x1c-\x1f\x85]+|[\s\v\pZ\x1c-\x1f\x85]+$', '', 'g') <> ''
                    AND currency <> '' AND vendor_number <> '' AND amount <> 0, false) AS accepted
    FROM invoices LEFT JOIN suppliers USING (vendor_id)
), store AS (
    SELECT invoice_id, currency, amount FROM gold WHERE accepted
    UNION ALL
    SELECT invoice_id, currency, amount FROM held WHERE invoice_id NOT IN (SELECT invoice_id FROM gold WHERE accepted)
), sides AS (
    SELECT currency, amount, true AS sent, accepted, invoice_id NOT IN (SELECT invoice_id FROM store) AS alone FROM gold
    UNION ALL
    SELECT currency, amount, false, true, invoice_id NOT IN (SELECT invoice_id FROM gold) FROM store
)
SELECT currency, count(*) FILTER (sent) AS source_count,
       coalesce(sum(amount) FILTER (sent), 0)::DECIMAL(38, 2) AS source_total,
       count(*) FILTER (NOT accepted) AS rejected_count, count(*) FILTER (sent AND alone) AS missing_count,
       count(*) FILTER (NOT sent) AS actual_count,
       coalesce(sum(amount) FILTER (NOT sent), 0)::DECIMAL(38, 2) AS actual_total,
       count(*) FILTER (NOT sent AND alone) AS unexpected_count, actual_total - source_total AS difference
FROM sides GROUP BY currency
