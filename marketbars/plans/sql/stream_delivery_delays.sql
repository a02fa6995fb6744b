WITH delivered AS (
    SELECT b.run_id, date_trunc('hour', r.requested_at) AS hour, b.received_at,
           CAST(floor((epoch_us(b.received_at) - epoch_us(r.requested_at)) / 1000000) AS BIGINT) AS delay
    FROM bar_extracts b JOIN fetch_runs r ON r.run_id = b.run_id
)
SELECT hour, count(DISTINCT run_id) AS attempts, count(*) AS rows,
       avg(delay) AS mean_delay_seconds, max(delay) AS max_delay_seconds
FROM delivered
WHERE received_at < hour + INTERVAL 25 HOUR
GROUP BY hour
