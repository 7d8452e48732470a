-- Current payables by supplier country, currency and year.
WITH invoices AS (
    SELECT * FROM erp_invoices WHERE invoice_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY row_id DESC) = 1
), suppliers AS (
    SELECT * FROM erp_suppliers WHERE vendor_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY vendor_id ORDER BY row_id DESC) = 1
)
SELECT country, currency, year(invoice_date)::INT AS invoice_year, count(*) AS invoices,
       count(DISTINCT vendor_id) AS suppliers, coalesce(sum(amount), 0)::DECIMAL(38, 2) AS total_amount
FROM invoices LEFT JOIN suppliers USING (vendor_id)
GROUP BY ALL
