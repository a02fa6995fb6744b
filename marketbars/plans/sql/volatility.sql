WITH {{landed}}, {{valid}}, {{metrics}}
SELECT ticker, date, daily_return_pct, volatility_7d FROM metrics
