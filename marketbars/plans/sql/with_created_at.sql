WITH {{landed}}, {{valid}}, {{metrics}}
SELECT *, TIMESTAMPTZ '2026-01-01 00:00:00+00' AS created_at FROM metrics
