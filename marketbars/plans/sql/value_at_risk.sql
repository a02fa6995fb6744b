WITH {{landed}}, {{valid}}, {{metrics}},
series AS (
    SELECT ticker, ticker AS name, daily_return_pct AS value FROM metrics WHERE daily_return_pct IS NOT NULL
    UNION ALL
    SELECT NULL, NULL, daily_return_pct FROM metrics WHERE daily_return_pct IS NOT NULL
),
ranked AS (
    SELECT ticker, value, count(*) OVER (PARTITION BY name) AS n, row_number() OVER (PARTITION BY name ORDER BY value) AS place
    FROM series
)
SELECT ticker, any_value(n) AS n,
       max(value) FILTER (WHERE place <= ceil(n / 20)) AS var_95,
       CAST(round(CAST(avg(value) FILTER (WHERE place <= ceil(n / 20)) AS DECIMAL(28,12)), 6) AS DOUBLE) AS shortfall_95,
       max(value) FILTER (WHERE place <= ceil(n / 100)) AS var_99,
       CAST(round(CAST(avg(value) FILTER (WHERE place <= ceil(n / 100)) AS DECIMAL(28,12)), 6) AS DOUBLE) AS shortfall_99,
       min(value) AS worst_return
FROM ranked
GROUP BY ticker
