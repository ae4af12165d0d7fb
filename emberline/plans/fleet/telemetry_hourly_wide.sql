WITH measured AS (
    SELECT sensor_id, date_trunc('hour', epoch_ms(ms)) AS hour_start, sensor_number,
        count(*) AS readings, avg(reading_value) AS mean_temperature
    FROM usable
    GROUP BY 1, 2, 3
),
alerted AS (
    SELECT sensor_id, date_trunc('hour', epoch_ms(ms)) AS hour_start, sensor_number,
        count(*) AS alerts
    FROM alerts
    GROUP BY 1, 2, 3
)
SELECT sensor_id, hour_start, coalesce(m.readings, 0) AS readings, mean_temperature,
    coalesce(a.alerts, 0) AS alerts,
    CASE WHEN coalesce(m.sensor_number, a.sensor_number) IS NOT NULL
        THEN coalesce(t.pressure, 0) END AS pressure
FROM measured m
FULL JOIN alerted a USING (sensor_id, hour_start)
LEFT JOIN table_pressures t ON t.sensor_number = coalesce(m.sensor_number, a.sensor_number)
