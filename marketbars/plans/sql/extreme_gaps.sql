WITH {{landed}}, {{valid}}, {{metrics}}
SELECT ticker, date, company, previous_close, open_price, gap_pct FROM metrics WHERE abs(gap_pct) >= 5.0
