-- The cells that are longer than their field in the target.
WITH cells AS (
    SELECT 'erp_suppliers' AS dataset, *
    FROM (SELECT row_id, COLUMNS(['vendor_name', 'country', 'notes'])::VARCHAR
          FROM erp_suppliers)
    UNPIVOT (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_id))))
    UNION ALL
    SELECT 'erp_invoices' AS dataset, *
    FROM (SELECT row_id, COLUMNS(['invoice_num', 'description'])::VARCHAR
          FROM erp_invoices)
    UNPIVOT (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_id))))
), widths (column_name, max_length) AS (
    VALUES ('vendor_name', 60), ('country', 2), ('notes', 1000), ('invoice_num', 30), ('description', 240)
)
SELECT DISTINCT dataset, row_id, column_name, length(cell)::INT AS value_length, max_length
FROM cells JOIN widths USING (column_name) WHERE length(cell) > max_length
