WITH wide_rows AS (SELECT * FROM quotes_wide), {{unpivoted_wide}}
SELECT run_id, date, ticker, open, high, low, close, volume, dividends, stock_splits FROM unpivoted
