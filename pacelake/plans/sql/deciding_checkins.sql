-- The check-in that sets each day's soreness.
SELECT *
FROM checkins
WHERE soreness BETWEEN 1 AND 10
QUALIFY row_number() OVER (PARTITION BY athlete_id, entry_date ORDER BY saved_at DESC, checkin_id DESC) = 1
