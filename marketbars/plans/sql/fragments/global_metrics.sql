g1 AS (
    SELECT *,
           lag(close_price) OVER (ORDER BY date, company, ticker) AS previous_close,
           CAST(round(TRY_CAST(avg(close_price) OVER (w ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS DECIMAL(28,8)), 2) AS DOUBLE) AS mov_avg_14d,
           CAST(round(TRY_CAST(avg(volume) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS DECIMAL(28,8)), 2) AS DOUBLE) AS avg_volume_7d,
           first_value(close_price) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS first_close
    FROM valid
    WINDOW w AS (PARTITION BY ticker ORDER BY date)
),
g2 AS (
    SELECT *,
           CAST(round(TRY_CAST((close_price - previous_close) / nullif(previous_close, 0) * 100 AS DECIMAL(28,8)), 2) AS DOUBLE) AS daily_return_pct,
           CAST(round(TRY_CAST(high_price - low_price AS DECIMAL(28,8)), 2) AS DOUBLE) AS daily_range,
           CAST(round(TRY_CAST((high_price - low_price) / nullif(low_price, 0) * 100 AS DECIMAL(28,8)), 2) AS DOUBLE) AS daily_range_pct,
           CAST(round(TRY_CAST((open_price - previous_close) / nullif(previous_close, 0) * 100 AS DECIMAL(28,8)), 2) AS DOUBLE) AS gap_pct,
           CAST(round(TRY_CAST(volume / nullif(avg_volume_7d, 0) AS DECIMAL(28,8)), 2) AS DOUBLE) AS volume_ratio,
           CAST(round(TRY_CAST((close_price - first_close) / nullif(first_close, 0) * 100 AS DECIMAL(28,8)), 2) AS DOUBLE) AS cumulative_return
    FROM g1
),
g3 AS (
    SELECT *,
           CAST(round(TRY_CAST(stddev_samp(daily_return_pct) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS DECIMAL(28,8)), 2) AS DOUBLE) AS volatility_7d,
           CASE WHEN count(daily_return_pct) OVER (PARTITION BY date) > 0 THEN
               CAST(sum(CAST(daily_return_pct AS DECIMAL(38,2))) OVER (PARTITION BY date) AS DOUBLE)
               / count(daily_return_pct) OVER (PARTITION BY date) END AS sector_avg_return
    FROM g2
),
global_metrics AS (
    SELECT ticker, date, company, open_price, high_price, low_price, close_price, volume,
           dividends, stock_splits, previous_close, daily_return_pct, daily_range, daily_range_pct,
           gap_pct, mov_avg_14d, volatility_7d, avg_volume_7d, volume_ratio, sector_avg_return,
           CAST(round(TRY_CAST(daily_return_pct - sector_avg_return AS DECIMAL(28,8)), 2) AS DOUBLE) AS relative_performance,
           cumulative_return
    FROM g3
)
