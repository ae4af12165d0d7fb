WITH days AS (
    SELECT sensor_id, DATE '2025-03-03' + unnest([0, 1, 2, 3, 4]) AS reading_date FROM sensor_info
),
marks AS (
    SELECT DISTINCT d.sensor_id, reading_date, reading_id, ms
    FROM days d
    JOIN readings r ON r.sensor_number = d.sensor_id AND epoch_ms(ms)::DATE = reading_date
    UNION ALL
    SELECT sensor_id, reading_date, NULL, epoch_ms(reading_date) + unnest([0, 86400000])
    FROM days
)
SELECT sensor_id, reading_date, count(reading_id) AS readings,
    (count(DISTINCT ms // 3600000) FILTER (reading_id IS NOT NULL))::INTEGER AS active_hours,
    max(pause) AS longest_silence_ms
FROM (
    SELECT *, ms - lag(ms) OVER (PARTITION BY sensor_id, reading_date ORDER BY ms) AS pause
    FROM marks
)
GROUP BY 1, 2
