WITH ok AS (
    SELECT b.* FROM bar_extracts b
    JOIN fetch_runs r ON r.run_id = b.run_id AND r.status = 'success'
),
per_ticker AS (
    SELECT upper(trim(ticker)) AS ticker, CAST(count(*) AS BIGINT) AS n,
           CAST(count(DISTINCT run_id) AS BIGINT) AS attempts,
           CAST(count(*) FILTER (WHERE close IS NULL OR isnan(close) OR close <= 0) AS BIGINT) AS bad_close,
           min(date) AS first_date, max(date) AS last_date
    FROM ok GROUP BY 1
),
distinct_rows AS (
    SELECT upper(trim(ticker)) AS ticker, count(*) AS d
    FROM (SELECT DISTINCT run_id, ticker, date FROM ok) GROUP BY 1
)
SELECT p.ticker, p.n AS "rows", CAST(p.n - d.d AS BIGINT) AS repeated_rows, p.attempts, p.bad_close, p.first_date, p.last_date
FROM per_ticker p JOIN distinct_rows d ON d.ticker = p.ticker
