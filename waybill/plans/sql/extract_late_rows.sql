-- The rows of each extraction that are stamped no later than the newest row of the extractions before it.
WITH stamps AS (
    SELECT 'erp_suppliers' AS dataset, extract_no, last_update_date FROM erp_suppliers
    UNION ALL
    SELECT 'erp_invoices', extract_no, last_update_date FROM erp_invoices
), marked AS (
    SELECT *, max(last_update_date) OVER (
        PARTITION BY dataset ORDER BY extract_no RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS watermark
    FROM stamps
)
SELECT dataset, extract_no, watermark, count(*) AS row_count, count(*) - count(last_update_date) AS undated_rows,
       count(*) FILTER (last_update_date <= watermark) AS late_rows,
       (max(watermark::DATE - last_update_date::DATE) FILTER (last_update_date <= watermark))::INT AS most_days_late
FROM marked GROUP BY dataset, extract_no, watermark
