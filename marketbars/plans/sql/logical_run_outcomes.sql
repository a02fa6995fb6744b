WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY job, logical_date ORDER BY attempt DESC, run_id DESC) AS rn
    FROM fetch_runs
),
agg AS (
    SELECT job, logical_date, CAST(count(*) AS BIGINT) AS attempts, max(attempt) AS final_attempt,
           bool_or(status = 'success') AS succeeded,
           min(requested_at) AS first_requested_at, max(requested_at) AS last_requested_at
    FROM fetch_runs GROUP BY job, logical_date
)
SELECT a.job, a.logical_date, a.attempts, a.final_attempt, r.run_id AS final_run_id, r.status AS final_status,
       a.succeeded, a.first_requested_at, a.last_requested_at
FROM agg a JOIN ranked r ON r.job = a.job AND r.logical_date = a.logical_date AND r.rn = 1
