-- Read with newest_thresholds as athletes.
SELECT athlete_id, week_start, lthr, z1_samples, z2_samples, z3_samples, z4_samples, z5_samples, avg_pct_z2, tss, tsb
FROM stream_weekly_zones
FULL JOIN (
    SELECT athlete_id, date_trunc('week', date)::DATE AS week_start, avg(pct_z2) AS avg_pct_z2
    FROM run_zone_shares
    JOIN run_spans USING (athlete_id, activity_id)
    GROUP BY ALL
) USING (athlete_id, week_start)
FULL JOIN (
    SELECT athlete_id, date_trunc('week', date)::DATE AS week_start, sum(tss) AS tss, arg_max(tsb, date) AS tsb
    FROM training_load_daily
    GROUP BY ALL
) USING (athlete_id, week_start)
LEFT JOIN athletes USING (athlete_id)
