WITH {{landed}}, {{valid}}, {{metrics}},
series AS (
    SELECT ticker, company, date, close_price,
           max(close_price) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak_close
    FROM metrics
),
scored AS (
    SELECT *, CAST(round(TRY_CAST((close_price - peak_close) / nullif(peak_close, 0) * 100 AS DECIMAL(28,8)), 2) AS DOUBLE) AS drawdown_pct
    FROM series
),
trough AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY ticker
            ORDER BY drawdown_pct, date, peak_close, close_price, company) AS rn
        FROM scored
    ) WHERE rn = 1
)
SELECT t.ticker, t.company,
       (SELECT min(s.date) FROM scored s WHERE s.ticker = t.ticker AND s.date <= t.date AND s.close_price = t.peak_close) AS peak_date,
       t.date AS trough_date, t.peak_close, t.close_price AS trough_close, t.drawdown_pct AS max_drawdown_pct
FROM trough t
