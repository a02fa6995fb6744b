SELECT run_id, upper(trim(ticker)) AS ticker, date, CAST(count(*) AS BIGINT) AS copies
FROM bar_extracts GROUP BY ALL HAVING count(*) > 1
