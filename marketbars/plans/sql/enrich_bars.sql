WITH {{landed}}, {{valid}}, {{metrics}}
SELECT * FROM metrics
