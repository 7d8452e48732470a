-- Predicted against real rejects; only a zero credit limit goes unforeseen.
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
SELECT idempotency_key, count(*) AS records,
       count(*) FILTER (credit_limit IS NULL OR missing[1] <> 'credit_limit') AS predicted,
       count(*) FILTER (len(missing) > 0) AS rejected, rejected - predicted AS unforeseen,
       predicted / nullif(rejected, 0) AS recall
FROM checked GROUP BY idempotency_key
