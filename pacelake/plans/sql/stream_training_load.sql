SELECT * FROM training_load_daily
