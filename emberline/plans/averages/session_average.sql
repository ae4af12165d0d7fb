WITH marked AS (
    SELECT *,
        coalesce(ms - lag(ms) OVER (PARTITION BY sensor_id ORDER BY ms) > 30000, true) AS opens
    FROM readings
    WHERE reading_value IS NOT NULL
)
SELECT sensor_id, epoch_ms(min(ms)) AS session_start,
    epoch_ms(max(ms) + 30000) AS reading_timestamp, avg(reading_value) AS reading_value,
    count(*) AS readings
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY sensor_id ORDER BY ms) AS spell FROM marked)
GROUP BY sensor_id, spell
