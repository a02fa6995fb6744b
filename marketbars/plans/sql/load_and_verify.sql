WITH {{run_extracts}}, {{run_metrics}}
SELECT CAST(count(*) AS BIGINT) AS total_records, CAST(count(DISTINCT company) AS BIGINT) AS companies,
       min(date) AS earliest_date, max(date) AS latest_date
FROM run_metrics
