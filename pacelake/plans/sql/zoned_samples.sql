-- Every sample with its heart-rate zone and the athlete's four zone cuts.
SELECT *,
    1 + (heart_rate >= cuts[1])::INT + (heart_rate >= cuts[2])::INT + (heart_rate >= cuts[3])::INT
        + (heart_rate >= cuts[4])::INT AS zone
FROM (
    SELECT s.*, coalesce(cuts, [125, 145, 160, 175]) AS cuts
    FROM run_samples s
    LEFT JOIN (
        SELECT athlete_id, [round_even(lthr * pct / 100, 0) FOR pct IN [85, 90, 95, 100]] AS cuts
        FROM athletes
        WHERE lthr > 0
    ) USING (athlete_id)
)
