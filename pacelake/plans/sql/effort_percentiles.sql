SELECT athlete_id, signal, count(*) AS sample_count, quantile_cont(value, 0.05) AS p5, quantile_cont(value, 0.5) AS p50,
    quantile_cont(value, 0.95) AS p95, quantile_cont(value, 0.99) AS p99, max(value) AS max_value
FROM (
    SELECT athlete_id, unnest(['heart_rate', 'power']) AS signal, unnest([heart_rate, power]) AS value
    FROM run_samples
    WHERE heart_rate IS NOT NULL AND ts::DATE <= DATE '2025-03-14'
)
WHERE value IS NOT NULL
GROUP BY athlete_id, signal
