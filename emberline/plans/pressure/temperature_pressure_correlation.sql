WITH pairs AS (
    SELECT r.sensor_number, reading_value,
        CASE WHEN c.ms IS NULL THEN t.pressure ELSE c.pressure END AS pressure
    FROM usable r
    ASOF LEFT JOIN deciding_changes c ON r.sensor_number = c.sensor_number AND r.ms >= c.ms
    LEFT JOIN table_pressures t ON r.sensor_number = t.sensor_number
)
SELECT sensor_number AS sensor_id, count(*) AS pairs, avg(pressure) AS mean_pressure,
    CASE WHEN count(*) >= 3 AND min(reading_value) < max(reading_value)
        AND min(pressure) < max(pressure) THEN corr(reading_value, pressure) END AS correlation
FROM pairs
WHERE isfinite(pressure)
GROUP BY sensor_number
