SELECT run_id, CAST(count(*) AS BIGINT) AS "rows", CAST(count(DISTINCT upper(trim(ticker))) AS BIGINT) AS tickers,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM bar_extracts GROUP BY run_id
