WITH RECURSIVE covers AS (
    SELECT zone_id, zone_id AS covered FROM site_zones
    UNION
    SELECT c.zone_id, z.zone_id FROM covers c JOIN site_zones z ON z.parent_zone_id = c.covered
)
SELECT c.zone_id, count(DISTINCT covered) AS covered_zones, count(DISTINCT s.sensor_id) AS sensors,
    count(reading_value) AS readings, avg(reading_value) AS mean_value,
    max(reading_value) AS max_value
FROM covers c
LEFT JOIN sensor_info s ON s.zone_id = c.covered
LEFT JOIN usable r ON r.sensor_number = s.sensor_id
GROUP BY c.zone_id
