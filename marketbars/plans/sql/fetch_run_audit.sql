WITH long_runs AS (SELECT * FROM fetch_runs WHERE layout = 'long'),
asked AS (
    SELECT DISTINCT run_id, upper(trim(t)) AS ticker
    FROM (SELECT run_id, unnest(tickers) AS t FROM long_runs)
    WHERE t IS NOT NULL
),
got AS (
    SELECT b.run_id, upper(trim(b.ticker)) AS ticker, count(*) AS n
    FROM bar_extracts b JOIN long_runs r ON r.run_id = b.run_id
    GROUP BY ALL
),
keys AS (SELECT run_id, ticker FROM asked UNION SELECT run_id, ticker FROM got)
SELECT k.run_id, k.ticker, a.ticker IS NOT NULL AS requested,
       CAST(coalesce(g.n, 0) AS BIGINT) AS "rows", s.ticker IS NOT NULL AS known
FROM keys k
LEFT JOIN asked a ON a.run_id = k.run_id AND a.ticker = k.ticker
LEFT JOIN got g ON g.run_id = k.run_id AND g.ticker = k.ticker
LEFT JOIN symbols s ON s.ticker = k.ticker
