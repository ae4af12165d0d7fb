SELECT sensor_id, date_trunc('minute', epoch_ms(ms)) + INTERVAL 1 MINUTE AS window_end,
    count(*) AS alerts
FROM alerts
GROUP BY 1, 2
