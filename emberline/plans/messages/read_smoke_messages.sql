SELECT topic_partition, topic_offset, epoch_ms(epoch_ms(broker_time)) AS broker_time,
    sensor_id AS message_text
FROM smoke_messages
LEFT JOIN alerts USING (topic_partition, topic_offset)
