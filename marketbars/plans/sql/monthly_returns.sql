WITH {{landed}}, {{valid}}, {{metrics}}
SELECT ticker, arg_max(company, date) AS company, CAST(date_trunc('month', date) AS DATE) AS month,
       CAST(count(*) AS BIGINT) AS trading_days, min(date) AS first_date, max(date) AS last_date,
       arg_min(close_price, date) AS first_close, arg_max(close_price, date) AS last_close,
       CAST(round(TRY_CAST((arg_max(close_price, date) - arg_min(close_price, date)) / nullif(arg_min(close_price, date), 0) * 100 AS DECIMAL(28,8)), 2) AS DOUBLE) AS month_return
FROM metrics GROUP BY ticker, CAST(date_trunc('month', date) AS DATE)
