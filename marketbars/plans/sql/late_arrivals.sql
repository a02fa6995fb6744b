WITH {{run_extracts}},
run_rows AS (
    SELECT run_id, ticker, date, received_at FROM (
        SELECT *, row_number() OVER (
            PARTITION BY run_id, ticker, date
            ORDER BY received_at DESC, open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST,
                     close DESC NULLS LAST, volume DESC NULLS LAST, dividends DESC NULLS LAST,
                     stock_splits DESC NULLS LAST) AS rn
        FROM run_landed
    ) WHERE rn = 1
),
as_of AS (SELECT run_id, max(date) AS as_of FROM run_rows GROUP BY run_id),
scored AS (
    SELECT x.run_id, x.ticker, x.date,
           CAST(trunc((epoch_us(x.received_at) - epoch_us(r.requested_at)) / 1000000.0) AS BIGINT) AS delay_seconds,
           CASE
               WHEN r.period = 'max' THEN NULL
               WHEN r.period = 'ytd' THEN CAST(make_date(year(a.as_of), 1, 1) - 1 AS DATE)
               WHEN regexp_matches(r.period, '^[1-9][0-9]*d$') THEN CAST(a.as_of - CAST(regexp_extract(r.period, '^([0-9]+)', 1) AS INTEGER) AS DATE)
               WHEN regexp_matches(r.period, '^[1-9][0-9]*mo$') THEN CAST(a.as_of - to_months(CAST(regexp_extract(r.period, '^([0-9]+)', 1) AS INTEGER)) AS DATE)
               WHEN regexp_matches(r.period, '^[1-9][0-9]*y$') THEN CAST(a.as_of - to_years(CAST(regexp_extract(r.period, '^([0-9]+)', 1) AS INTEGER)) AS DATE)
           END AS cutoff
    FROM run_rows x JOIN fetch_runs r ON r.run_id = x.run_id JOIN as_of a ON a.run_id = x.run_id
)
SELECT run_id, ticker, date, delay_seconds, coalesce(date <= cutoff, false) AS out_of_period
FROM scored
WHERE delay_seconds > 3600 OR coalesce(date <= cutoff, false)
