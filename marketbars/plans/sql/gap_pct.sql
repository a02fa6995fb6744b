WITH {{landed}}, {{valid}}, {{metrics}}
SELECT ticker, date, open_price, previous_close, gap_pct FROM metrics
