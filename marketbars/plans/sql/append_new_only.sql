WITH {{run_extracts}}, {{run_metrics}},
ordered AS (
    SELECT m.*, row_number() OVER (PARTITION BY m.ticker, m.date ORDER BY r.requested_at, m.run_id) AS rn
    FROM run_metrics m JOIN fetch_runs r ON r.run_id = m.run_id
)
SELECT * EXCLUDE (rn) FROM ordered WHERE rn = 1
