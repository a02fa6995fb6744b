WITH {{landed}},
per_key AS (
    SELECT ticker, date, CAST(count(DISTINCT run_id) AS BIGINT) AS attempts,
           CAST(count(DISTINCT close) AS BIGINT) AS distinct_closes,
           min(close) AS min_close, max(close) AS max_close
    FROM landed GROUP BY ticker, date HAVING count(DISTINCT close) >= 2
)
SELECT p.*, c.close AS current_close
FROM per_key p LEFT JOIN current_bars c ON c.ticker = p.ticker AND c.date = p.date
