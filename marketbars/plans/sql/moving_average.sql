WITH {{landed}}, {{valid}}, {{metrics}}
SELECT ticker, date, close_price, mov_avg_14d FROM metrics
