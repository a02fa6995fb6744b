WITH {{run_extracts}}, {{run_metrics}},
per_run AS (SELECT run_id, count(*) AS n, min(date) AS start_date, max(date) AS end_date FROM run_metrics GROUP BY run_id)
SELECT r.run_id, r.tickers AS ticker, CAST(coalesce(p.n, 0) AS BIGINT) AS records_loaded, p.start_date, p.end_date
FROM fetch_runs r LEFT JOIN per_run p ON p.run_id = r.run_id
WHERE r.status = 'success' AND r.layout = 'long'
