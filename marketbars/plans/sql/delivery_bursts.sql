WITH stepped AS (
    SELECT *, upper(trim(ticker)) AS name,
           received_at >= lag(received_at) OVER (ORDER BY received_at) + INTERVAL 30 MINUTE AS opens
    FROM bar_extracts
),
numbered AS (
    SELECT *, count(*) FILTER (WHERE opens) OVER (ORDER BY received_at) AS burst FROM stepped
),
minutes AS (
    SELECT burst, max(rows) AS peak_rows
    FROM (SELECT burst, date_trunc('minute', received_at) AS minute, count(*) AS rows FROM numbered GROUP BY ALL)
    GROUP BY burst
)
SELECT min(received_at) AS burst_start, max(received_at) AS burst_end, count(*) AS rows,
       count(DISTINCT run_id) AS attempts, count(DISTINCT name) AS tickers, any_value(peak_rows) AS peak_rows
FROM numbered JOIN minutes USING (burst)
GROUP BY burst
