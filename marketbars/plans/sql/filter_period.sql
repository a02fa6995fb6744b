WITH {{landed}},
bounds AS (SELECT max(date) AS as_of FROM current_bars)
SELECT ticker, date, open, high, low, close, volume, dividends, stock_splits
FROM current_bars, bounds
WHERE date <= as_of AND date > CAST(as_of - INTERVAL 1 YEAR AS DATE)
