WITH {{landed}}, {{valid}}, {{metrics}}
SELECT ticker, date, volume, avg_volume_7d FROM metrics
