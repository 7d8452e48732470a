-- Each distinct due date, read strictly as day/month/year.
WITH parsed AS (
    SELECT due_date, count(*) AS row_count,
           CASE WHEN regexp_full_match(due_date, '[0-9 ]?[0-9]/[0-9]{1,2}/[0-9]{4}') AND due_date NOT LIKE '%/0000'
                THEN try_strptime(ltrim(due_date), '%d/%m/%Y')::DATE END AS parsed_date
    FROM erp_invoices WHERE due_date IS NOT NULL GROUP BY due_date
)
SELECT due_date, parsed_date IS NULL AS failed, parsed_date, row_count FROM parsed
