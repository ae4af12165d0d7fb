SELECT reading_id, sensor_id, epoch_ms(ms) AS reading_timestamp, count(*) OVER w AS readings,
    avg(reading_value) OVER w AS mean_value, min(reading_value) OVER w AS min_value,
    max(reading_value) OVER w AS max_value
FROM usable
WINDOW w AS (PARTITION BY sensor_id ORDER BY ms RANGE BETWEEN 3600000 PRECEDING AND CURRENT ROW)
