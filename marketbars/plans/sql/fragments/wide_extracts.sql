wide_rows AS (
    SELECT DISTINCT q.*
    FROM quotes_wide q
    JOIN fetch_runs r ON r.run_id = q.run_id AND r.status = 'success' AND r.layout = 'wide'
),
{{unpivoted_wide}},
run_bars AS (
    SELECT DISTINCT run_id, ticker, date, open, high, low, close, volume, dividends, stock_splits
    FROM unpivoted
)
