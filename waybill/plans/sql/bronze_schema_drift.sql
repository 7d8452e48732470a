-- Each manifest beside the one before it in its dataset.
WITH manifests AS (
    SELECT job_id, workspace_id, created_at, unnest(manifest) FROM job_runs WHERE manifest IS NOT NULL
)
SELECT job_id, workspace_id, dataset_name, row_number() OVER w AS snapshot_no, schema_fingerprint,
       lag(schema_fingerprint) OVER w AS previous_fingerprint,
       snapshot_no > 1 AND previous_fingerprint IS DISTINCT FROM schema_fingerprint AS drifted,
       row_count - lag(row_count) OVER w AS row_change
FROM manifests WINDOW w AS (PARTITION BY workspace_id, dataset_name ORDER BY created_at, job_id)
