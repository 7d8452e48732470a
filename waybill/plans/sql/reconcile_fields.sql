-- The fields in which a matched invoice differs between source and target.
WITH invoices AS (
    SELECT * FROM erp_invoices WHERE invoice_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY row_id DESC) = 1
), held AS (
    SELECT * FROM target_invoices WHERE invoice_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY target_id DESC) = 1
), cells AS (
    SELECT invoice_id,
           unnest(['vendor_id', 'invoice_num', 'org_code', 'currency', 'amount', 'invoice_date', 'description'])
               AS field_name,
           unnest([s.vendor_id::VARCHAR, s.invoice_num, s.org_code, s.currency, s.amount::VARCHAR,
                   s.invoice_date::VARCHAR, s.description]) AS expected_value,
           unnest([t.vendor_id::VARCHAR, t.invoice_num, t.org_code, t.currency, t.amount::VARCHAR,
                   t.invoice_date::VARCHAR, t.description]) AS actual_value
    FROM invoices s JOIN held t USING (invoice_id)
)
SELECT * FROM cells WHERE expected_value IS DISTINCT FROM actual_value
