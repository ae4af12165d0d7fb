SELECT ['model_team', 'model', 'team', 'total'][grouping(sensor_model, managed_by) + 1]
        AS rollup_level,
    sensor_model, managed_by, count(*) AS sensors, count(*) - count(r.readings) AS silent_sensors,
    coalesce(sum(r.readings), 0)::BIGINT AS readings, coalesce(sum(a.alerts), 0)::BIGINT AS alerts,
    sum(total) / sum(r.readings) AS mean_temperature
FROM sensor_info s
LEFT JOIN (
    SELECT sensor_number, count(*) AS readings, sum(reading_value) AS total FROM usable GROUP BY 1
) r ON r.sensor_number = s.sensor_id
LEFT JOIN (
    SELECT sensor_number, count(*) AS alerts FROM alerts GROUP BY 1
) a ON a.sensor_number = s.sensor_id
GROUP BY CUBE (sensor_model, managed_by)
