WITH {{wide_extracts}}, {{run_metrics}}
SELECT * FROM run_metrics
