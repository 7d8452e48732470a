-- Supplier hierarchies, walked down from their tops. What is never reached lies on or below a loop.
WITH RECURSIVE suppliers AS (
    SELECT * FROM erp_suppliers WHERE vendor_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY vendor_id ORDER BY row_id DESC) = 1
), walked (vendor_id, top_id, missing_parent_id, depth) AS (
    SELECT vendor_id, vendor_id, parent_vendor_id, 0 FROM suppliers s
    WHERE NOT EXISTS (SELECT 1 FROM suppliers p WHERE p.vendor_id = s.parent_vendor_id)
    UNION ALL
    SELECT s.vendor_id, top_id, missing_parent_id, depth + 1
    FROM walked w JOIN suppliers s ON s.parent_vendor_id = w.vendor_id
)
SELECT vendor_id,
       CASE WHEN top_id IS NULL THEN 'cycle' WHEN missing_parent_id IS NULL THEN 'ok' ELSE 'orphan' END AS link_state,
       CASE WHEN link_state = 'ok' THEN top_id END AS root_vendor_id,
       CASE WHEN link_state = 'ok' THEN depth END AS wave, missing_parent_id
FROM suppliers LEFT JOIN walked USING (vendor_id)
