WITH {{landed}}, {{valid}}
SELECT ticker, date, close_price,
       CAST(round(TRY_CAST(avg(close_price) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS DECIMAL(28,8)), 2) AS DOUBLE) AS mov_avg_7d
FROM valid
