SELECT DISTINCT 'smoke_alerts' AS measurement, nullif(sensor_id, '') AS sensor,
    epoch_ms(ms) AS point_time, 1::BIGINT AS alert_count
FROM alerts
