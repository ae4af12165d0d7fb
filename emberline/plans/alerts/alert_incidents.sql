WITH marked AS (
    SELECT *, ms - lag(ms) OVER (PARTITION BY sensor_id ORDER BY ms) AS pause FROM alerts
)
SELECT sensor_id, epoch_ms(min(ms)) AS first_alert, epoch_ms(max(ms)) AS last_alert,
    count(*) AS alerts, max(pause) FILTER (pause > 300000) AS quiet_before_ms
FROM (
    SELECT *, count(*) FILTER (pause > 300000) OVER (PARTITION BY sensor_id ORDER BY ms) AS incident
    FROM marked
)
GROUP BY sensor_id, incident
