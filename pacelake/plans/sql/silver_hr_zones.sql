WITH entries AS (
    SELECT athlete_id, activity_id, activity_date, fetched_at, report_id,
        unnest(zones) AS entry, generate_subscripts(zones, 1) AS position
    FROM zone_reports
), first_report AS (
    SELECT *, entry.zone_number AS zone, coalesce(entry.secs_in_zone, 0) AS secs, entry.zone_low_boundary AS low
    FROM entries
    WHERE entry.zone_number IS NOT NULL
    QUALIFY rank() OVER (PARTITION BY athlete_id, activity_id ORDER BY fetched_at, report_id) = 1
), winners AS (
    SELECT * FROM first_report QUALIFY row_number() OVER (PARTITION BY report_id, zone ORDER BY position DESC) = 1
)
SELECT athlete_id, activity_id, activity_date AS date,
    round_even(1000 * sum(if(zone = 1, secs, 0)) / sum(secs), 0) / 10 AS pct_z1,
    round_even(1000 * sum(if(zone = 2, secs, 0)) / sum(secs), 0) / 10 AS pct_z2,
    round_even(1000 * sum(if(zone = 3, secs, 0)) / sum(secs), 0) / 10 AS pct_z3,
    round_even(1000 * sum(if(zone = 4, secs, 0)) / sum(secs), 0) / 10 AS pct_z4,
    round_even(1000 * sum(if(zone = 5, secs, 0)) / sum(secs), 0) / 10 AS pct_z5,
    max(low) FILTER (zone = 1) AS z1_low_bpm,
    max(low) FILTER (zone = 2) AS z2_low_bpm,
    max(low) FILTER (zone = 3) AS z3_low_bpm,
    max(low) FILTER (zone = 4) AS z4_low_bpm,
    max(low) FILTER (zone = 5) AS z5_low_bpm,
    sum(secs) AS total_seconds_in_zones
FROM winners
GROUP BY ALL
HAVING sum(secs) <> 0
