WITH series AS (
    SELECT athlete_id, count(*) AS weeks, least(4, count(*) // 2) AS k,
        list(avg_pace_sec_km ORDER BY week_start) AS paces, list(avg_hr ORDER BY week_start) AS pulses
    FROM efficiency_trend
    GROUP BY athlete_id
    HAVING count(*) >= 4
)
SELECT athlete_id, weeks, k AS compared_weeks,
    list_avg(paces[-k:]) - list_avg(paces[:k]) AS pace_delta_sec_km,
    list_avg(pulses[-k:]) - list_avg(pulses[:k]) AS hr_delta_bpm,
    if(pace_delta_sec_km < 0, 'faster', 'slower') AS pace_direction,
    if(hr_delta_bpm < 0, 'lower', 'higher') AS hr_direction,
    list_avg(pulses) AS mean_weekly_hr
FROM series
