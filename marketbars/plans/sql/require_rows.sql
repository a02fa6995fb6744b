SELECT r.run_id, CAST(count(b.run_id) AS BIGINT) AS rows, count(b.run_id) > 0 AS ok
FROM fetch_runs r LEFT JOIN bar_extracts b ON b.run_id = r.run_id
WHERE r.layout = 'long'
GROUP BY r.run_id
