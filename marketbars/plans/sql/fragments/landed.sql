landed AS (
    SELECT b.run_id, b.received_at, b.date, upper(trim(b.ticker)) AS ticker,
           CASE WHEN isnan(b.open) THEN NULL ELSE b.open END AS open,
           CASE WHEN isnan(b.high) THEN NULL ELSE b.high END AS high,
           CASE WHEN isnan(b.low) THEN NULL ELSE b.low END AS low,
           CASE WHEN isnan(b.close) THEN NULL ELSE b.close END AS close,
           CASE WHEN isnan(b.volume) THEN NULL ELSE b.volume END AS volume,
           CASE WHEN isnan(b.dividends) THEN NULL ELSE b.dividends END AS dividends,
           CASE WHEN isnan(b.stock_splits) THEN NULL ELSE b.stock_splits END AS stock_splits,
           r.requested_at
    FROM bar_extracts b
    JOIN fetch_runs r ON r.run_id = b.run_id AND r.status = 'success'
),
current_bars AS (
    SELECT ticker, date, open, high, low, close, volume, dividends, stock_splits, run_id, received_at
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY ticker, date
            ORDER BY requested_at DESC, run_id DESC, received_at DESC,
                     open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST,
                     close DESC NULLS LAST, volume DESC NULLS LAST,
                     dividends DESC NULLS LAST, stock_splits DESC NULLS LAST) AS rn
        FROM landed
    ) WHERE rn = 1
)
