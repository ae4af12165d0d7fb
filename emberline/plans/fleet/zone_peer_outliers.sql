WITH by_sensor AS (
    SELECT s.sensor_id, date_trunc('hour', epoch_ms(ms)) AS hour_start, zone_id,
        list(reading_value ORDER BY reading_value)[(count(*) + 1) // 2] AS sensor_median
    FROM usable r
    JOIN sensor_info s ON s.sensor_id = r.sensor_number
    GROUP BY 1, 2, 3
),
by_zone AS (
    SELECT zone_id, hour_start, count(*) AS zone_sensors,
        list(sensor_median ORDER BY sensor_median)[(count(*) + 1) // 2] AS zone_median
    FROM by_sensor
    GROUP BY 1, 2
)
SELECT sensor_id, hour_start, zone_id, zone_sensors, sensor_median, zone_median,
    sensor_median - zone_median AS deviation
FROM by_sensor
JOIN by_zone USING (zone_id, hour_start)
WHERE zone_sensors >= 3 AND abs(sensor_median - zone_median) > 5
