-- Each later submission of an idempotency key against the first, as bags of records.
WITH records AS (
    SELECT idempotency_key, submit_id, min(submit_id) OVER (PARTITION BY idempotency_key) AS first_submit_id,
           [supplier_number, supplier_name, tax_id, country, credit_limit::VARCHAR] AS content,
           row_number() OVER (PARTITION BY idempotency_key, submit_id, content) AS copy_no,
           count(*) OVER (PARTITION BY idempotency_key, submit_id) AS size
    FROM load_records
), compared AS (
    SELECT r.idempotency_key, r.submit_id, r.first_submit_id, count(*) AS records, count(f.copy_no) AS shared
    FROM records r LEFT JOIN records f
      ON f.idempotency_key = r.idempotency_key AND f.submit_id = r.first_submit_id AND f.copy_no = r.copy_no
     AND f.content IS NOT DISTINCT FROM r.content
    WHERE r.submit_id > r.first_submit_id GROUP BY ALL
)
SELECT idempotency_key, submit_id, first_submit_id, records, records - shared AS ignored_records,
       size - shared AS withdrawn_records, ignored_records + withdrawn_records > 0 AS is_conflict
FROM compared JOIN (SELECT DISTINCT idempotency_key, submit_id AS first_submit_id, size FROM records)
USING (idempotency_key, first_submit_id)
