WITH {{landed}},
pairs AS (
    SELECT ticker, date AS gap_start, lead(date) OVER (PARTITION BY ticker ORDER BY date) AS gap_end
    FROM current_bars
),
counted AS (
    SELECT ticker, gap_start, gap_end,
           CAST((SELECT count(*) FROM range(gap_start + 1, gap_end, INTERVAL 1 DAY) t(d) WHERE isodow(d) <= 5) AS INTEGER) AS missing_weekdays
    FROM pairs WHERE gap_end IS NOT NULL
)
SELECT * FROM counted WHERE missing_weekdays > 3
