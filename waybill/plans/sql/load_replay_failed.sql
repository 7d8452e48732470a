-- What became of each rejected record in the replays of its load.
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
SELECT r.record_id, r.idempotency_key, r.supplier_number,
       CASE WHEN bool_or(len(retry.missing) = 0) THEN 'recovered' WHEN count(retry.record_id) > 0 THEN 'failed_again'
            ELSE 'not_replayed' END AS outcome,
       max(retry.record_id) FILTER (len(retry.missing) = 0) AS recovered_by
FROM checked r LEFT JOIN checked retry
  ON retry.replay_of = r.idempotency_key AND retry.supplier_number = r.supplier_number AND retry.submit_id > r.submit_id
WHERE len(r.missing) > 0 GROUP BY r.record_id, r.idempotency_key, r.supplier_number
