WITH {{landed}},
have AS (SELECT DISTINCT ticker, date FROM current_bars WHERE close > 0),
days AS (SELECT date, row_number() OVER (ORDER BY date) AS day FROM (SELECT DISTINCT date FROM have)),
missing AS (
    SELECT s.ticker, d.date, d.day,
           d.day - row_number() OVER (PARTITION BY s.ticker ORDER BY d.day) AS span
    FROM symbols s
    JOIN days d ON d.date >= s.listed_on AND (s.delisted_on IS NULL OR d.date < s.delisted_on)
    ANTI JOIN have h ON h.ticker = s.ticker AND h.date = d.date
)
SELECT ticker, min(date) AS first_date, max(date) AS last_date, count(*) AS missing_days
FROM missing
GROUP BY ticker, span
