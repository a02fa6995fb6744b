WITH {{landed}}
SELECT ticker, date, open, high, low, close, volume, dividends, stock_splits
FROM current_bars WHERE close > 0
