WITH {{landed}}, {{valid}}, {{metrics}},
snap AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY date DESC) AS rn FROM metrics
    ) WHERE rn = 1
)
SELECT ticker, company, date, volatility_7d, CAST(rank() OVER (ORDER BY volatility_7d DESC) AS INTEGER) AS rank
FROM snap WHERE volatility_7d IS NOT NULL
