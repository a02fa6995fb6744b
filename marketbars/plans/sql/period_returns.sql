WITH {{landed}},
bounds AS (SELECT max(date) AS as_of FROM current_bars),
kept AS (
    SELECT c.ticker, c.date, c.close, coalesce(s.company, lower(c.ticker)) AS company
    FROM current_bars c CROSS JOIN bounds LEFT JOIN symbols s ON s.ticker = c.ticker
    WHERE c.date <= as_of AND c.date > CAST(as_of - INTERVAL 1 YEAR AS DATE) AND c.close > 0
),
per AS (
    SELECT ticker, company, min(date) AS first_date, max(date) AS last_date,
           arg_min(close, date) AS first_close, arg_max(close, date) AS last_close
    FROM kept GROUP BY ticker, company
)
SELECT *, CAST(round(TRY_CAST((last_close - first_close) / nullif(first_close, 0) * 100 AS DECIMAL(28,8)), 2) AS DOUBLE) AS period_return
FROM per
