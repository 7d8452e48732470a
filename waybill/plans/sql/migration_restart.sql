-- What an undisturbed staged migration leaves stored for each extraction.
WITH checked AS (
    SELECT *, coalesce(invoice_id <> 0 AND amount <> 0 AND currency <> '', false) AS ok FROM erp_invoices
), ranked AS (
    SELECT *, ok AND row_number() OVER (PARTITION BY ok, invoice_id ORDER BY extract_no DESC, row_id DESC) = 1 AS kept
    FROM checked
)
SELECT extract_no, 1::BIGINT AS snapshots, 1::BIGINT AS ledger_entries, count(*) FILTER (ok) AS accepted,
       count(*) FILTER (NOT ok) AS rejected, count(*) FILTER (kept) AS stored_count,
       coalesce(sum(amount) FILTER (kept), 0)::DECIMAL(38, 2) AS stored_total
FROM ranked GROUP BY extract_no
