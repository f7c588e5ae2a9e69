SELECT checkin_id, athlete_id, entry_date, soreness, mood, soreness_location, count(*) AS deliveries,
    coalesce(soreness BETWEEN 1 AND 10, true) AS valid,
    if(soreness NOT BETWEEN 1 AND 10, 'soreness_out_of_range', NULL) AS violation,
    checkin_id IN (SELECT checkin_id FROM deciding_checkins) AS in_force
FROM checkins
GROUP BY checkin_id, athlete_id, entry_date, soreness, mood, soreness_location
