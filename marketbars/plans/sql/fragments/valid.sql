valid AS (
    SELECT c.ticker, c.date, coalesce(s.company, lower(c.ticker)) AS company,
           c.open AS open_price, c.high AS high_price, c.low AS low_price, c.close AS close_price,
           c.volume, c.dividends, c.stock_splits
    FROM current_bars c
    LEFT JOIN symbols s ON s.ticker = c.ticker
    WHERE c.close > 0
)
