WITH goals AS (
    SELECT *, if(target_pace_min_per_km > 0, target_pace_min_per_km * 60, NULL) AS pace,
        round_even(pace, 0)::BIGINT AS whole_pace
    FROM athletes
)
SELECT athlete_id, target_race_date - DATE '2025-03-14' AS days_to_race,
    printf('%d:%02d min/km', whole_pace // 60, whole_pace % 60) AS target_pace,
    round_even(pace * 21.0975, 0)::BIGINT AS target_seconds, seconds AS predicted_seconds,
    seconds - target_seconds AS gap_seconds,
    printf('%s%d:%02d', if(gap_seconds > 0, '+', '-'), abs(gap_seconds) // 60, abs(gap_seconds) % 60) AS gap_text
FROM goals
LEFT JOIN (SELECT * FROM race_predictions WHERE distance = 'half_marathon' AND seconds > 0) USING (athlete_id)
