SELECT athlete_id, soreness FROM deciding_checkins WHERE entry_date = DATE '2025-03-14'
