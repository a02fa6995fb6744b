WITH {{landed}}, {{valid}}, {{global_metrics}}
SELECT ticker, date, company, close_price, previous_close FROM global_metrics
