-- The fields in which a supplier differs from its state in the extraction before.
WITH states AS (
    SELECT vendor_id, extract_no, [vendor_name, tax_id, iban, email, address, country, status] AS state
    FROM erp_suppliers WHERE vendor_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY vendor_id, extract_no ORDER BY row_id DESC) = 1
), paired AS (
    SELECT *, lag(extract_no) OVER w AS previous_extract_no, lag(state, 1, state) OVER w AS earlier
    FROM states WINDOW w AS (PARTITION BY vendor_id ORDER BY extract_no)
)
SELECT vendor_id, extract_no, previous_extract_no,
       list_filter(['vendor_name', 'tax_id', 'iban', 'email', 'address', 'country', 'status'],
                   lambda field, i: state[i] IS DISTINCT FROM earlier[i]) AS changed_fields,
       CASE WHEN previous_extract_no IS NULL THEN 'new' WHEN len(changed_fields) > 0 THEN 'changed'
            ELSE 'unchanged' END AS change_type
FROM paired
