WITH landed AS (
    SELECT run_id, count(*) AS n FROM (
        SELECT run_id FROM bar_extracts UNION ALL SELECT run_id FROM quotes_wide
    ) GROUP BY run_id
),
logical AS (
    SELECT job, logical_date, bool_or(status = 'success') AS recovered FROM fetch_runs GROUP BY ALL
)
SELECT r.run_id, r.job, r.logical_date, CAST(l.n AS BIGINT) AS "rows", g.recovered
FROM fetch_runs r
JOIN landed l ON l.run_id = r.run_id
JOIN logical g ON g.job = r.job AND g.logical_date = r.logical_date
WHERE r.status = 'failed'
