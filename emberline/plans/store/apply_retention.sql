SELECT measurement, point_time::DATE AS point_date, count(*) FILTER (NOT stays) AS expired,
    count(*) FILTER (stays) AS kept, min(point_time) FILTER (stays) AS oldest_kept
FROM (
    SELECT DISTINCT write_id, measurement, epoch_ms(ms) AS point_time,
        epoch_ms(ms) >= TIMESTAMP '2025-03-05 12:00:00' AS stays
    FROM tagged_writes
)
GROUP BY ALL
