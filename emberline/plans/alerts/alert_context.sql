WITH instants AS (
    SELECT * FROM usable
    QUALIFY row_number() OVER (PARTITION BY sensor_id, ms ORDER BY reading_id DESC) = 1
)
SELECT topic_partition, topic_offset, a.sensor_id, epoch_ms(a.ms) AS alert_time,
    CASE WHEN a.ms - r.ms <= 7200000 THEN reading_id END AS reading_id,
    CASE WHEN a.ms - r.ms <= 7200000 THEN reading_value END AS temperature,
    CASE WHEN a.ms - r.ms <= 7200000 THEN a.ms - r.ms END AS age_ms
FROM alerts a
ASOF LEFT JOIN instants r ON a.sensor_id = r.sensor_id AND a.ms >= r.ms
