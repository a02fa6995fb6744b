unpivoted_raw AS (
    SELECT run_id, date, 'ORB' AS ticker, orb_open AS open, orb_high AS high, orb_low AS low, orb_close AS close, orb_volume AS volume, orb_dividends AS dividends, orb_stock_splits AS stock_splits FROM wide_rows
    UNION ALL SELECT run_id, date, 'KLP', klp_open, klp_high, klp_low, klp_close, klp_volume, klp_dividends, klp_stock_splits FROM wide_rows
    UNION ALL SELECT run_id, date, 'TQN', tqn_open, tqn_high, tqn_low, tqn_close, tqn_volume, tqn_dividends, tqn_stock_splits FROM wide_rows
    UNION ALL SELECT run_id, date, 'MVX', mvx_open, mvx_high, mvx_low, mvx_close, mvx_volume, mvx_dividends, mvx_stock_splits FROM wide_rows
    UNION ALL SELECT run_id, date, 'ZEL', zel_open, zel_high, zel_low, zel_close, zel_volume, zel_dividends, zel_stock_splits FROM wide_rows
    UNION ALL SELECT run_id, date, 'QUL.B', qul_b_open, qul_b_high, qul_b_low, qul_b_close, qul_b_volume, qul_b_dividends, qul_b_stock_splits FROM wide_rows
),
unpivoted AS (
    SELECT run_id, date, ticker,
           CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
           CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
           CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
           CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
           CASE WHEN isnan(volume) THEN NULL ELSE volume END AS volume,
           CASE WHEN isnan(dividends) THEN NULL ELSE dividends END AS dividends,
           CASE WHEN isnan(stock_splits) THEN NULL ELSE stock_splits END AS stock_splits
    FROM unpivoted_raw
    WHERE NOT (coalesce(isnan(open), true) AND coalesce(isnan(high), true) AND coalesce(isnan(low), true)
               AND coalesce(isnan(close), true) AND coalesce(isnan(volume), true)
               AND coalesce(isnan(dividends), true) AND coalesce(isnan(stock_splits), true))
)
