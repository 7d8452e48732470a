-- The rejected records of the submissions that take effect.
WITH checked AS (
    SELECT *, list_filter([
        CASE WHEN coalesce(supplier_number, '') = '' THEN 'supplier_number' END,
        CASE WHEN coalesce(supplier_name, '') = '' THEN 'supplier_name' END,
        CASE WHEN coalesce(tax_id, '') = '' THEN 'tax_id' END,
        CASE WHEN coalesce(credit_limit, 0) = 0 THEN 'credit_limit' END
    ], lambda field: field IS NOT NULL) AS missing
    FROM load_records
    QUALIFY submit_id = min(submit_id) OVER (PARTITION BY idempotency_key)
)
SELECT record_id, 'job-' || idempotency_key AS job_id, supplier_number, supplier_name, missing AS missing_fields,
       $$missing ['$$ || array_to_string(missing, $$', '$$) || $$']$$ AS error_text
FROM checked WHERE len(missing) > 0
