-- Terms that every job's definition may use. Times are epoch milliseconds, in columns called ms.
WITH readings AS (
    SELECT *, epoch_ms(reading_timestamp) AS ms,
        CASE WHEN regexp_full_match(sensor_id, '[+-]?[0-9]+')
            THEN TRY_CAST(sensor_id AS INTEGER)::BIGINT END AS sensor_number
    FROM archived_readings
),
usable AS (
    SELECT DISTINCT reading_id, sensor_id, sensor_number, ms, reading_value
    FROM readings
    WHERE sensor_id IS NOT NULL AND isfinite(reading_value)
),
-- Each piece of a payload is a whole UTF-8 character, or the start of one that becomes U+FFFD.
alert_texts AS (
    SELECT topic_partition, topic_offset, epoch_ms(broker_time) AS ms,
        coalesce(TRY(decode(payload)), array_to_string(list_transform(
            regexp_extract_all(hex(payload),
                '(?:C[2-9A-F]|D.|E0[AB].|ED[89].|E[1-9ABCEF][89AB].)(?:[89AB].)?'
                || '|(?:F0[9AB].|F48.|F[1-3][89AB].)(?:[89AB].){0,2}|..'),
            lambda piece: coalesce(TRY(decode(unhex(piece))), chr(65533))), '')) AS sensor_id
    FROM smoke_messages
    WHERE payload IS NOT NULL
),
alerts AS (
    SELECT *,
        CASE WHEN regexp_full_match(sensor_id, '[+-]?[0-9]+')
            THEN TRY_CAST(sensor_id AS INTEGER)::BIGINT END AS sensor_number
    FROM alert_texts
),
table_pressures AS (
    SELECT sensor_id AS sensor_number, row_no, pressure,
        count(*) OVER (PARTITION BY sensor_id) AS source_rows
    FROM sensor_pressure
    WHERE sensor_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sensor_id ORDER BY row_no DESC) = 1
),
deciding_changes AS (
    SELECT sensor_id AS sensor_number, epoch_ms(changed_at) AS ms, change_id,
        NOT is_deleted AS present, CASE WHEN NOT is_deleted THEN pressure END AS pressure
    FROM pressure_changes
    WHERE sensor_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sensor_id, changed_at ORDER BY change_id DESC) = 1
),
write_tags AS (
    SELECT write_id, tag.tag_key, tag.tag_value
    FROM (SELECT write_id, unnest(tag_set) AS tag, generate_subscripts(tag_set, 1) AS place
        FROM point_writes)
    WHERE tag.tag_key <> '' AND tag.tag_value <> ''
    QUALIFY row_number() OVER (PARTITION BY write_id, tag.tag_key ORDER BY place DESC) = 1
),
tagged_writes AS (
    SELECT write_id, measurement, epoch_ms(point_time) AS ms, coalesce(tags, '') AS tags
    FROM point_writes
    LEFT JOIN (
        SELECT write_id, string_agg(
            regexp_replace(tag_key, '([\\,=])', '\\\1', 'g') || '='
            || regexp_replace(tag_value, '([\\,=])', '\\\1', 'g'), ',' ORDER BY tag_key) AS tags
        FROM write_tags
        GROUP BY write_id
    ) USING (write_id)
),
write_fields AS (
    SELECT write_id, measurement, tags, ms, field_type, field_key, float_value, int_value
    FROM (
        SELECT write_id, 'float' AS field_type, unnest(float_fields).field_key AS field_key,
            unnest(float_fields).field_value AS float_value, NULL::BIGINT AS int_value,
            generate_subscripts(float_fields, 1) AS place
        FROM point_writes
        UNION ALL
        SELECT write_id, 'int', unnest(int_fields).field_key, NULL, unnest(int_fields).field_value,
            generate_subscripts(int_fields, 1)
        FROM point_writes
    ) JOIN tagged_writes USING (write_id)
    WHERE field_key <> '' AND (isfinite(float_value) OR int_value IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY write_id, field_type, field_key ORDER BY place DESC) = 1
),
stored_fields AS (
    SELECT * FROM write_fields
    QUALIFY row_number() OVER (
        PARTITION BY measurement, tags, ms, field_type, field_key ORDER BY write_id DESC) = 1
),
stored_temperatures AS (
    SELECT sensor, ms, float_value AS stored
    FROM stored_fields
    JOIN (SELECT write_id, min(tag_value) AS sensor FROM write_tags
        GROUP BY write_id HAVING bool_and(tag_key = 'sensor')) USING (write_id)
    WHERE measurement = 'temperature_readings' AND field_type = 'float'
        AND field_key = 'temperature'
),
expected_temperatures AS (
    SELECT sensor_id AS sensor, ms, arg_max(reading_value, reading_id) AS expected
    FROM usable
    WHERE sensor_id <> ''
    GROUP BY ALL
)
