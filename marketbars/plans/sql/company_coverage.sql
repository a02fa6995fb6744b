WITH {{landed}}, {{valid}}, {{metrics}}
SELECT ticker, arg_max(company, date) AS company, CAST(count(*) AS BIGINT) AS records,
       min(date) AS earliest_date, max(date) AS latest_date,
       arg_min(close_price, date) AS first_close, arg_max(close_price, date) AS last_close,
       arg_max(cumulative_return, date) AS cumulative_return
FROM metrics GROUP BY ticker
