WITH {{landed}}, {{valid}}, {{metrics}}
SELECT ticker, date, close_price, previous_close, daily_return_pct FROM metrics
