SELECT 0::BIGINT AS reading_id, NULL::VARCHAR AS reading_guid,
    date_trunc('minute', epoch_ms(ms)) + INTERVAL 1 MINUTE AS reading_timestamp,
    avg(reading_value) AS reading_value, NULL::VARCHAR AS reading_description, sensor_id
FROM readings
WHERE reading_value IS NOT NULL
GROUP BY 3, sensor_id
