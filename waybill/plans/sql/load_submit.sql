-- Each submission with the result of its key's first submission.
WITH checked AS (
    SELECT *, list_filter([
        CASE WHEN coalesce(supplier_number, '') = '' THEN 'supplier_number' END,
        CASE WHEN coalesce(supplier_name, '') = '' THEN 'supplier_name' END,
        CASE WHEN coalesce(tax_id, '') = '' THEN 'tax_id' END,
        CASE WHEN coalesce(credit_limit, 0) = 0 THEN 'credit_limit' END
    ], lambda field: field IS NOT NULL) AS missing
    FROM load_records
    QUALIFY submit_id = min(submit_id) OVER (PARTITION BY idempotency_key)
), store AS (
    SELECT * FROM checked WHERE len(missing) = 0
    QUALIFY row_number() OVER (PARTITION BY supplier_number ORDER BY submit_id DESC, record_id DESC) = 1
), ledger AS (
    SELECT idempotency_key, submit_id AS first_id, count(*) FILTER (len(missing) = 0) AS accepted,
           count(*) FILTER (len(missing) > 0) AS rejected
    FROM checked GROUP BY ALL
)
SELECT submit_id, idempotency_key, 'job-' || idempotency_key AS job_id, 'file-' || idempotency_key AS file_id,
       accepted, rejected, submit_id <> first_id AS is_repeat,
       (SELECT count(*) FROM store
        WHERE store.submit_id = s.submit_id AND store.idempotency_key = s.idempotency_key) AS surviving
FROM (SELECT DISTINCT submit_id, idempotency_key FROM load_records) s JOIN ledger USING (idempotency_key)
