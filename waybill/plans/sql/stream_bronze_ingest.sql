-- The totals of each extraction, which Bronze must show once every row has landed exactly once.
SELECT extract_no, count(*) AS row_count, count(DISTINCT row_id) AS distinct_rows,
       coalesce(sum(amount), 0)::DECIMAL(38, 2) AS amount_total, count(remit_iban) AS protected_cells,
       count(DISTINCT remit_iban) AS distinct_ibans
FROM erp_invoices GROUP BY extract_no
