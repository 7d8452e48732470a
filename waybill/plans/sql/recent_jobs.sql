-- The 50 newest jobs.
SELECT job_id, row_number() OVER (ORDER BY created_at DESC, job_id)::INT AS recency_rank, job_type, status, attempt,
       created_at
FROM job_runs QUALIFY recency_rank <= 50
