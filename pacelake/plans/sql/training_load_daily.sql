SELECT * EXCLUDE (recent) FROM load_series WHERE recent
