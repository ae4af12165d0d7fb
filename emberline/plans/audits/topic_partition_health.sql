WITH messages AS (
    SELECT *, topic_offset - 1
        - lag(topic_offset) OVER (PARTITION BY topic, topic_partition ORDER BY topic_offset) AS hole
    FROM (
        SELECT 'readings' AS topic, * FROM reading_messages
        UNION ALL
        SELECT 'smoke', * FROM smoke_messages
    )
)
SELECT topic, topic_partition, date_trunc('hour', epoch_ms(epoch_ms(broker_time))) AS hour_start,
    count(*) AS messages, count(*) - count(payload) AS null_payloads,
    coalesce(sum(octet_length(payload)), 0)::BIGINT AS payload_bytes,
    min(topic_offset) AS first_offset, max(topic_offset) AS last_offset,
    coalesce(sum(hole), 0)::BIGINT AS skipped_offsets
FROM messages
GROUP BY 1, 2, 3
