WITH {{landed}}
SELECT ticker, date, dividends, stock_splits FROM current_bars
WHERE dividends > 0 OR (stock_splits IS NOT NULL AND stock_splits <> 0)
