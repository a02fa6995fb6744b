WITH {{landed}}, {{valid}}, {{metrics}}
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY date DESC) AS rn FROM metrics
) WHERE rn = 1
