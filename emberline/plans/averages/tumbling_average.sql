SELECT sensor_id, date_trunc('hour', epoch_ms(ms)) + INTERVAL 1 HOUR AS reading_timestamp,
    avg(reading_value) AS reading_value, count(*) AS readings
FROM readings
WHERE reading_value IS NOT NULL
GROUP BY 1, 2
