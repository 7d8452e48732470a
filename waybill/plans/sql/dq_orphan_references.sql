-- The supplier ids in use that the supplier master lacks.
WITH links AS (
    SELECT 'erp_invoices' AS dataset, vendor_id AS orphan_id, 'vendor_id' AS column_name, row_id FROM erp_invoices
    UNION ALL
    SELECT 'erp_suppliers', parent_vendor_id, 'parent_vendor_id', row_id FROM erp_suppliers
)
SELECT dataset, orphan_id, column_name, count(*) AS row_count, min(row_id) AS first_row_id
FROM links
WHERE orphan_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM erp_suppliers WHERE vendor_id = orphan_id)
GROUP BY ALL
