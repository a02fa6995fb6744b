WITH counts AS (SELECT upper(trim(ticker)) AS ticker, count(*) AS n FROM bar_extracts GROUP BY 1)
SELECT ticker, CAST(n AS BIGINT) AS approx_rows FROM counts
WHERE n >= 0.05 * (SELECT sum(n) FROM counts)
