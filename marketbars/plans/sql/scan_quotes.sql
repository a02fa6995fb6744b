SELECT run_id, received_at, date, upper(trim(ticker)) AS ticker, open, high, low, close, volume, dividends, stock_splits
FROM bar_extracts
WHERE upper(trim(ticker)) IN ('ORB', 'KLP', 'TQN', 'MVX', 'ZEL', 'QUL.B')
