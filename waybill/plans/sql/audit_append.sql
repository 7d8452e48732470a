-- Finished jobs, hashed one after the other onto the ends of their workflows' chains.
WITH RECURSIVE finished AS (
    SELECT job_id, workflow_id, row_number() OVER (PARTITION BY workflow_id ORDER BY completed_at, job_id) AS step,
           -- Enough for the ASCII names of stages and statuses; other characters would need escaping.
           to_json({action: job_type, details: {attempt: attempt, status: status}, object_ref: 'job-' || job_id})
               AS canonical
    FROM job_runs WHERE workflow_id IS NOT NULL AND completed_at IS NOT NULL
), chained (job_id, chain_id, step, seq, prev_hash, entry_hash) AS (
    SELECT NULL::BIGINT, workflow_id, 0::BIGINT, count(audit_id), NULL::VARCHAR,
           coalesce(arg_max(entry_hash, audit_id), repeat('0', 64))
    FROM (SELECT DISTINCT workflow_id FROM finished) LEFT JOIN audit_log ON chain_id = workflow_id
    GROUP BY workflow_id
    UNION ALL
    SELECT f.job_id, chain_id, f.step, seq + 1, entry_hash, sha256(entry_hash || '|' || canonical)
    FROM chained c JOIN finished f ON f.workflow_id = c.chain_id AND f.step = c.step + 1
)
SELECT job_id, chain_id, seq, prev_hash, entry_hash FROM chained WHERE step > 0
