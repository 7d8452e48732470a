-- The head of each chain at the end of each day on which it grew.
WITH entries AS (
    SELECT *, created_at::DATE AS anchor_date, row_number() OVER (PARTITION BY chain_id ORDER BY audit_id) AS seq,
           max(audit_id) OVER (PARTITION BY chain_id ORDER BY created_at::DATE) AS head_id
    FROM audit_log
), days AS (
    SELECT chain_id, anchor_date, head_id, count(*) AS day_entries FROM entries GROUP BY ALL
)
SELECT d.chain_id, d.anchor_date, audit_id, seq, entry_hash AS anchor_hash, day_entries
FROM days d JOIN entries e ON e.audit_id = d.head_id
