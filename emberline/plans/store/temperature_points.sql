SELECT 'temperature_readings' AS measurement, nullif(sensor_id, '') AS sensor,
    epoch_ms(ms) AS point_time, 'temperature' AS field_key, reading_value AS float_value,
    NULL::BIGINT AS int_value
FROM readings
WHERE isfinite(reading_value)
