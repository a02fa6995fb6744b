WITH {{landed}}, {{valid}}, {{global_metrics}}
SELECT * FROM global_metrics
