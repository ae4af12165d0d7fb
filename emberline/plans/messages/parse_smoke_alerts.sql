SELECT topic_partition, topic_offset, sensor_id, epoch_ms(ms) AS alert_time, 1 AS alert_count
FROM alerts
