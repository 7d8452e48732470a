-- The snapshots that depend on each key version.
WITH manifests AS (
    SELECT job_id, workspace_id, created_at, unnest(manifest) FROM job_runs WHERE manifest IS NOT NULL
), aged AS (
    SELECT *, row_number() OVER (PARTITION BY workspace_id, dataset_name ORDER BY created_at DESC, job_id DESC) AS age
    FROM manifests
)
SELECT workspace_id, key_version, count(*) AS snapshots, count(DISTINCT dataset_name) AS datasets,
       coalesce(sum(row_count), 0)::BIGINT AS total_rows, count(*) FILTER (age = 1) AS current_snapshots,
       min(created_at) AS first_used_at, max(created_at) AS last_used_at
FROM aged GROUP BY workspace_id, key_version
