-- How many of each extraction's invoices the target holds.
SELECT extract_no, count(DISTINCT invoice_id) AS expected_count,
       count(DISTINCT invoice_id) FILTER (is_held) AS found_count,
       expected_count - found_count AS gap_count, found_count / nullif(expected_count, 0) AS coverage,
       gap_count > 0 AS has_gap
FROM (SELECT *, invoice_id IN (SELECT invoice_id FROM target_invoices) AS is_held FROM erp_invoices)
GROUP BY extract_no
