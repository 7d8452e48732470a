-- The differing fields of matched invoices, counted by the first cause that explains each.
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
), sent AS (
    FROM (SELECT invoice_id, COLUMNS(* EXCLUDE (invoice_id))::VARCHAR FROM erp_invoices)
    UNPIVOT INCLUDE NULLS (cell FOR field_name IN (COLUMNS(* EXCLUDE (invoice_id))))
), differences AS (
    SELECT *, list_transform([coalesce(expected_value, ''), actual_value], lambda cell: lower(
               regexp_replace(cell, '^[\s\v\pZ\x1c-\x1f\x85]+|[\s\v\pZ\x1c-\x1f\x85]+$', '', 'g'))) AS loose
    FROM cells WHERE expected_value IS DISTINCT FROM actual_value
), explained AS (
    SELECT invoice_id, field_name,
           CASE WHEN EXISTS (SELECT 1 FROM sent s WHERE s.invoice_id = d.invoice_id AND s.field_name = d.field_name
                                                    AND s.cell IS NOT DISTINCT FROM d.actual_value) THEN 'stale'
                WHEN actual_value IS NULL THEN 'dropped'
                WHEN loose[1] = '' THEN 'defaulted'
                WHEN loose[1] = loose[2] THEN 'normalized'
                WHEN field_name = 'invoice_date' THEN 'shifted'
                WHEN field_name NOT IN ('vendor_id', 'amount') AND expected_value ^@ actual_value THEN 'truncated'
                WHEN field_name = 'amount' AND abs(try_cast(expected_value AS DECIMAL(38, 2))
                                                   - try_cast(actual_value AS DECIMAL(38, 2))) < 1 THEN 'rounded'
                ELSE 'replaced' END AS cause
    FROM differences d
)
SELECT field_name, cause, count(*) AS invoices, min(invoice_id) AS first_invoice_id FROM explained GROUP BY ALL
