WITH {{landed}}, {{valid}}, {{metrics}}
SELECT ticker, date, daily_return_pct, sector_avg_return, relative_performance FROM metrics
