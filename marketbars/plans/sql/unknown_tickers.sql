WITH asked AS (
    SELECT ticker, count(*) AS attempts_requesting FROM (
        SELECT DISTINCT run_id, upper(trim(t)) AS ticker
        FROM (SELECT run_id, unnest(tickers) AS t FROM fetch_runs) WHERE t IS NOT NULL
    ) GROUP BY ticker
),
landed AS (SELECT upper(trim(ticker)) AS ticker, count(*) AS rows_landed FROM bar_extracts GROUP BY 1),
keys AS (SELECT ticker FROM asked UNION SELECT ticker FROM landed)
SELECT k.ticker, CAST(coalesce(a.attempts_requesting, 0) AS BIGINT) AS attempts_requesting,
       CAST(coalesce(l.rows_landed, 0) AS BIGINT) AS rows_landed
FROM keys k
LEFT JOIN asked a ON a.ticker = k.ticker
LEFT JOIN landed l ON l.ticker = k.ticker
WHERE k.ticker IS NOT NULL AND k.ticker NOT IN (SELECT ticker FROM symbols WHERE ticker IS NOT NULL)
