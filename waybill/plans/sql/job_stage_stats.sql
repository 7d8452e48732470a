-- Outcomes, nearest-rank run times and volume per stage and month.
WITH months AS (
    SELECT job_type, date_trunc('month', created_at)::DATE AS job_month, count(*) AS jobs,
           count(*) FILTER (status = 'succeeded') AS succeeded, count(*) FILTER (status = 'failed') AS failed,
           count(*) FILTER (status = 'failed' AND attempt >= max_attempts) AS exhausted,
           list_sort(list((epoch_us(completed_at) - epoch_us(started_at)) / 1e6)
                     FILTER (status = 'succeeded' AND completed_at >= started_at)) AS times,
           coalesce(sum(manifest.row_count), 0)::BIGINT AS extracted_rows
    FROM job_runs GROUP BY 1, 2
)
SELECT job_type, job_month, jobs, succeeded, failed, exhausted, times[(len(times) + 1) // 2] AS median_seconds,
       times[(19 * len(times) + 19) // 20] AS p95_seconds, extracted_rows
FROM months
