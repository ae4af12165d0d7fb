SELECT sensor_id, epoch_ms((floor(ms / 300000)::BIGINT + step) * 300000) AS reading_timestamp,
    avg(reading_value) AS reading_value, count(*) AS readings
FROM (SELECT *, unnest([1, 2]) AS step FROM readings WHERE reading_value IS NOT NULL)
GROUP BY 1, 2
