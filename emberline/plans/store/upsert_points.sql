SELECT measurement, tags, epoch_ms(ms) AS point_time, field_type, field_key, float_value,
    int_value, write_id
FROM stored_fields
