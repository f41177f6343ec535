SELECT * FROM loaded_speeds ORDER BY ALL LIMIT 5
