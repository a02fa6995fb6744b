WITH {{landed}}
SELECT * FROM current_bars
