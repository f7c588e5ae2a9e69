SELECT * EXCLUDE (recent) FROM load_series WHERE NOT recent
