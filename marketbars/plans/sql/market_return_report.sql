WITH {{landed}}, {{valid}}, {{metrics}},
listed AS (
    SELECT CAST(date_trunc('month', m.date) AS DATE) AS month, m.ticker, s.exchange, s.sector, m.daily_return_pct AS value
    FROM metrics m LEFT JOIN symbols s ON s.ticker = m.ticker
    WHERE m.daily_return_pct IS NOT NULL
),
levels AS (
    SELECT month, 'ticker' AS level, exchange, sector, ticker, ticker AS name, value FROM listed
    UNION ALL SELECT month, 'exchange_sector', exchange, sector, NULL, ticker, value FROM listed
    UNION ALL SELECT month, 'exchange', exchange, NULL, NULL, ticker, value FROM listed
    UNION ALL SELECT month, 'sector', NULL, sector, NULL, ticker, value FROM listed
    UNION ALL SELECT month, 'market', NULL, NULL, NULL, ticker, value FROM listed
)
SELECT month, level, exchange, sector, ticker, count(DISTINCT name) AS tickers, count(*) AS returns,
       CAST(round(CAST(avg(value) AS DECIMAL(28,12)), 6) AS DOUBLE) AS mean_return,
       CAST(round(CAST(stddev_samp(value) AS DECIMAL(28,12)), 6) AS DOUBLE) AS stddev_return,
       min(value) AS min_return, max(value) AS max_return
FROM levels
GROUP BY month, level, exchange, sector, ticker
