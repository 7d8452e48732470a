-- The records of each payload in which a required field is null or empty.
WITH cells AS (
    SELECT submit_id, record_id, field_name, coalesce(cell, '') = '' AS fails
    FROM (SELECT * REPLACE (credit_limit::VARCHAR AS credit_limit) FROM load_records)
    UNPIVOT INCLUDE NULLS (cell FOR field_name IN (supplier_number, supplier_name, tax_id, credit_limit))
)
SELECT submit_id, field_name, count(*) FILTER (NOT fails) AS passed, count(*) FILTER (fails) AS failed,
       coalesce(min(record_id, 5) FILTER (fails), []) AS sample_record_ids
FROM cells GROUP BY submit_id, field_name
