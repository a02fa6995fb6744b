WITH {{landed}}, {{valid}}, {{metrics}}
SELECT ticker, date, high_price, low_price, daily_range FROM metrics
