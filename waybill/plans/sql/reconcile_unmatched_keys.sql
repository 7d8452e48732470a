-- Every invoice id that is missing, unexpected or doubled in the target.
WITH sent AS (
    SELECT invoice_id, count(DISTINCT row_id) AS n FROM erp_invoices WHERE invoice_id IS NOT NULL GROUP BY ALL
), held AS (
    SELECT invoice_id, count(DISTINCT target_id) AS n FROM target_invoices WHERE invoice_id IS NOT NULL GROUP BY ALL
)
SELECT invoice_id, coalesce(sent.n, 0) AS source_rows, coalesce(held.n, 0) AS target_records,
       CASE WHEN held.n IS NULL THEN 'missing' WHEN sent.n IS NULL THEN 'unexpected' ELSE 'doubled' END AS finding
FROM sent FULL JOIN held USING (invoice_id) WHERE sent.n IS NULL OR held.n IS DISTINCT FROM 1
