-- The store after all submissions.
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
)
SELECT supplier_number, supplier_name, tax_id, country, credit_limit, record_id, idempotency_key FROM store
