WITH {{landed}}, {{valid}}, {{metrics}}
SELECT ticker, date, close_price, cumulative_return FROM metrics
