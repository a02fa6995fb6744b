WITH {{landed}},
flagged AS (
    SELECT ticker, date, run_id,
           list_filter([
               CASE WHEN close IS NULL OR close <= 0 THEN 'close_not_positive' END,
               CASE WHEN open IS NULL THEN 'open_missing' END,
               CASE WHEN volume IS NULL THEN 'volume_missing' END,
               CASE WHEN low <= 0 THEN 'low_not_positive' END,
               CASE WHEN high < low THEN 'high_below_low' END
           ], lambda x: x IS NOT NULL) AS reasons
    FROM current_bars
)
SELECT * FROM flagged WHERE len(reasons) > 0
