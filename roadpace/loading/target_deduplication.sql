SELECT min(id) AS id, * EXCLUDE (id) FROM loaded_speeds GROUP BY ALL
