WITH {{landed}}, {{valid}}, {{metrics}}
SELECT date, CAST(count(*) AS BIGINT) AS tickers, CAST(count(daily_return_pct) AS BIGINT) AS with_return,
       CASE WHEN count(daily_return_pct) > 0 THEN
           CAST(sum(CAST(daily_return_pct AS DECIMAL(38,2))) AS DOUBLE) / count(daily_return_pct) END AS sector_avg_return,
       min(daily_return_pct) AS min_return, max(daily_return_pct) AS max_return
FROM metrics GROUP BY date
