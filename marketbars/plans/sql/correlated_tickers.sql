WITH {{landed}}, {{valid}}, {{metrics}},
series AS (SELECT ticker, date, CAST(round(daily_return_pct * 100) AS HUGEINT) AS x FROM metrics WHERE daily_return_pct IS NOT NULL),
sums AS (
    SELECT a.ticker, b.ticker AS peer, count(*) AS n, sum(a.x) AS sx, sum(b.x) AS sy,
           sum(a.x * a.x) AS sxx, sum(b.x * b.x) AS syy, sum(a.x * b.x) AS sxy
    FROM series a JOIN series b ON a.date = b.date AND a.ticker <> b.ticker
    GROUP BY a.ticker, b.ticker
),
pairs AS (
    SELECT ticker, peer, n AS days,
           round(CAST(n * sxy - sx * sy AS DOUBLE) / (sqrt(CAST(n * sxx - sx * sx AS DOUBLE)) * sqrt(CAST(n * syy - sy * sy AS DOUBLE))), 6) + 0.0 AS correlation
    FROM sums
    WHERE n >= 60 AND n * sxx > sx * sx AND n * syy > sy * sy
)
SELECT ticker, CAST(rank AS INTEGER) AS rank, peer, days, correlation
FROM (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY correlation DESC, peer) AS rank FROM pairs)
WHERE rank <= 10
