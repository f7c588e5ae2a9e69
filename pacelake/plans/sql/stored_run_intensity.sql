SELECT athlete_id, activity_id, count(*) AS sample_count,
    round(1000 * count(*) FILTER (zone = 1) / count(*)) / 10 AS pct_z1,
    round(1000 * count(*) FILTER (zone = 2) / count(*)) / 10 AS pct_z2,
    round(1000 * count(*) FILTER (zone = 3) / count(*)) / 10 AS pct_z3,
    round(1000 * count(*) FILTER (zone = 4) / count(*)) / 10 AS pct_z4,
    round(1000 * count(*) FILTER (zone = 5) / count(*)) / 10 AS pct_z5,
    max(ftp_proxy_w) AS ftp_proxy_w, max(tss) AS tss
FROM zoned_samples
LEFT JOIN (SELECT * FROM run_scores WHERE NOT recent) USING (athlete_id, activity_id)
GROUP BY athlete_id, activity_id
