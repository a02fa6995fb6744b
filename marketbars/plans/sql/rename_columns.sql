SELECT run_id, received_at, date, ticker, open AS open_price, high AS high_price,
       low AS low_price, close AS close_price, volume, dividends, stock_splits
FROM bar_extracts
