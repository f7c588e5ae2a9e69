SELECT * EXCLUDE (recent) FROM run_scores WHERE recent
