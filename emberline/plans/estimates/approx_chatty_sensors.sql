SELECT sensor_id, count(*) AS alerts_estimate, (sum(count(*)) OVER ())::BIGINT AS total_alerts
FROM alerts
GROUP BY sensor_id
QUALIFY alerts_estimate * 1000 >= total_alerts
