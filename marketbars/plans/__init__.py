"""Jobs over a folder of landed tables: each takes (spark, folder) and returns a DataFrame."""
