WITH dist AS (
    SELECT DISTINCT b.run_id, b.ticker, b.date, b.close
    FROM bar_extracts b
    JOIN fetch_runs r ON r.run_id = b.run_id AND r.status = 'success' AND r.layout = 'long'
)
SELECT r.run_id,
       CAST(count(d.run_id) AS BIGINT) AS rows_fetched,
       CAST(count(d.run_id) FILTER (WHERE d.close > 0 AND NOT isnan(d.close)) AS BIGINT) AS rows_loaded
FROM fetch_runs r LEFT JOIN dist d ON d.run_id = r.run_id
WHERE r.status = 'success' AND r.layout = 'long'
GROUP BY r.run_id
