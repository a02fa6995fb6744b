WITH {{landed}}, {{valid}}, {{metrics}}
SELECT ticker, date, company, volume, avg_volume_7d, volume_ratio FROM metrics WHERE volume_ratio >= 2.0
