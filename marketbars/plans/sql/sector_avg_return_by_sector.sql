WITH {{landed}}, {{valid}}, {{metrics}},
sectored AS (
    SELECT m.ticker, m.date, s.sector, m.daily_return_pct
    FROM metrics m LEFT JOIN symbols s ON s.ticker = m.ticker
),
averaged AS (
    SELECT *,
           CASE WHEN count(daily_return_pct) OVER (PARTITION BY date, sector) > 0 THEN
               CAST(sum(CAST(daily_return_pct AS DECIMAL(38,2))) OVER (PARTITION BY date, sector) AS DOUBLE)
               / count(daily_return_pct) OVER (PARTITION BY date, sector) END AS sector_avg_return
    FROM sectored
)
SELECT ticker, date, sector, daily_return_pct, sector_avg_return,
       CAST(round(TRY_CAST(daily_return_pct - sector_avg_return AS DECIMAL(28,8)), 2) AS DOUBLE) AS relative_performance
FROM averaged
