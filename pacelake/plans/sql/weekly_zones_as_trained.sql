WITH pulses AS (
    SELECT s.athlete_id, ts, heart_rate,
        coalesce(held.lthr, a.lthr) AS then_lthr, coalesce(newest.lthr, a.lthr) AS now_lthr,
        if(then_lthr > 0, [round_even(then_lthr * pct / 100, 0) FOR pct IN [85, 90, 95, 100]],
            [125, 145, 160, 175]) AS cuts
    FROM run_samples s
    LEFT JOIN (SELECT * FROM athletes WHERE lthr > 0) a ON a.athlete_id = s.athlete_id
    LEFT JOIN (SELECT * FROM threshold_history WHERE valid_to IS NULL) newest ON newest.athlete_id = s.athlete_id
    LEFT JOIN threshold_history held ON held.athlete_id = s.athlete_id
        AND ts::DATE BETWEEN held.valid_from AND coalesce(held.valid_to, DATE '9999-12-31')
    WHERE heart_rate IS NOT NULL
)
SELECT athlete_id, date_trunc('week', ts)::DATE AS week_start, arg_max_null(then_lthr, ts) AS lthr,
    count(*) FILTER (heart_rate < cuts[1]) AS z1_samples,
    count(*) FILTER (heart_rate >= cuts[1] AND heart_rate < cuts[2]) AS z2_samples,
    count(*) FILTER (heart_rate >= cuts[2] AND heart_rate < cuts[3]) AS z3_samples,
    count(*) FILTER (heart_rate >= cuts[3] AND heart_rate < cuts[4]) AS z4_samples,
    count(*) FILTER (heart_rate >= cuts[4]) AS z5_samples,
    count(*) AS sample_count, 100 * (z1_samples + z2_samples) / sample_count AS easy_pct,
    100 * count(*) FILTER (heart_rate < if(now_lthr > 0, round_even(now_lthr * 90 / 100, 0), 145)) / sample_count
        AS restated_easy_pct
FROM pulses
GROUP BY athlete_id, week_start
