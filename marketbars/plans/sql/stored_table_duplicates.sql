WITH {{run_extracts}}, {{run_metrics}}
SELECT ticker, date, CAST(count(*) AS BIGINT) AS copies,
       CAST(count(DISTINCT close_price) AS BIGINT) AS distinct_closes,
       min(run_id) AS first_run_id, max(run_id) AS last_run_id
FROM run_metrics GROUP BY ticker, date HAVING count(*) > 1
