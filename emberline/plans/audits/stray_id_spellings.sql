SELECT sensor_id, sensor_number, count(DISTINCT reading_id) AS readings,
    epoch_ms(min(ms)) AS first_reading, epoch_ms(max(ms)) AS last_reading
FROM readings
WHERE sensor_id <> sensor_number::VARCHAR
GROUP BY 1, 2
