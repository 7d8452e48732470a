-- Each recorded anchor against the entry that it names.
SELECT job_id, workflow_id AS chain_id, anchor_audit_id, entry_hash AS found_hash,
       CASE WHEN head_id IS NULL THEN 'chain_missing' WHEN head_id < anchor_audit_id THEN 'truncated'
            WHEN audit_id IS NULL THEN 'entry_missing' WHEN entry_hash <> anchor_hash THEN 'rewritten'
            ELSE 'ok' END AS verdict
FROM job_runs
LEFT JOIN (SELECT chain_id AS workflow_id, max(audit_id) AS head_id FROM audit_log GROUP BY 1) USING (workflow_id)
LEFT JOIN audit_log ON chain_id = workflow_id AND audit_id = anchor_audit_id
WHERE workflow_id IS NOT NULL AND anchor_audit_id IS NOT NULL AND anchor_hash IS NOT NULL
