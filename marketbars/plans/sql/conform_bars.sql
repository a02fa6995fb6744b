SELECT run_id, received_at, date, ticker,
       CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
       CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
       CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
       CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
       CASE WHEN isnan(volume) THEN NULL ELSE volume END AS volume,
       CASE WHEN isnan(dividends) THEN NULL ELSE dividends END AS dividends,
       CASE WHEN isnan(stock_splits) THEN NULL ELSE stock_splits END AS stock_splits
FROM bar_extracts
