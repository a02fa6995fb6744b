WITH {{landed}}
SELECT c.ticker, c.date, coalesce(s.company, lower(c.ticker)) AS company
FROM current_bars c LEFT JOIN symbols s ON s.ticker = c.ticker
