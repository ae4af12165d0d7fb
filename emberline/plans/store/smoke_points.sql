SELECT 'smoke_alerts' AS measurement, nullif(sensor_id, '') AS sensor, epoch_ms(ms) AS point_time,
    'count' AS field_key, NULL::DOUBLE AS float_value, 1::BIGINT AS int_value,
    epoch_ms(ms) AS broker_time, topic_partition, topic_offset
FROM alerts
