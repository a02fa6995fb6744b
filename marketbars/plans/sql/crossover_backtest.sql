WITH {{landed}}, {{valid}}, {{metrics}},
signals AS (
    SELECT ticker, date, close_price,
           row_number() OVER w AS place, count(*) OVER (PARTITION BY ticker) AS places,
           CAST(round(TRY_CAST(avg(close_price) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS DECIMAL(28,8)), 2) AS DOUBLE) > mov_avg_14d AS is_on
    FROM metrics
    WINDOW w AS (PARTITION BY ticker ORDER BY date)
),
changes AS (
    SELECT ticker, place, is_on FROM signals
    QUALIFY is_on != lag(is_on, 1, false) OVER (PARTITION BY ticker ORDER BY date)
),
orders AS (
    SELECT ticker, is_on, place + 1 AS buy, lead(place) OVER (PARTITION BY ticker ORDER BY place) + 1 AS sell
    FROM changes
),
trades AS (
    SELECT o.ticker, row_number() OVER (PARTITION BY o.ticker ORDER BY o.buy) AS trade,
           b.date AS entry_date, b.close_price AS entry_close, s.date AS exit_date, s.close_price AS exit_close,
           s.place - b.place AS rows_held, coalesce(o.sell > b.places, true) AS is_open
    FROM orders o
    JOIN signals b ON b.ticker = o.ticker AND b.place = o.buy
    JOIN signals s ON s.ticker = o.ticker AND s.place = least(coalesce(o.sell, b.places), b.places)
    WHERE o.is_on
)
SELECT ticker, trade, entry_date, entry_close, exit_date, exit_close, rows_held,
       CAST(round(TRY_CAST((exit_close - entry_close) / entry_close * 100 AS DECIMAL(28,8)), 2) AS DOUBLE) AS return_pct,
       product(exit_close / entry_close) OVER (PARTITION BY ticker ORDER BY trade) AS growth,
       is_open
FROM trades
