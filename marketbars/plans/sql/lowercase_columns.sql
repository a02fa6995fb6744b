SELECT * FROM quotes_wide
