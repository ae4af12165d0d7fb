"""Explicit schemas for the input tables and topics. Schema inference is never used."""

READING_FIELDS = (
    "reading_id",
    "reading_guid",
    "reading_timestamp",
    "reading_value",
    "reading_description",
    "sensor_id",
)

# Columns that identify a message within its topic, and columns that define arrival order.
POSITION_COLUMNS = ("topic_partition", "topic_offset")
ARRIVAL_COLUMNS = ("broker_time", *POSITION_COLUMNS)

READING = (
    "reading_id bigint, reading_guid string, reading_timestamp timestamp, "
    "reading_value double, reading_description string, sensor_id string"
)
MESSAGE_POSITION_SCHEMA = "topic_partition bigint, topic_offset bigint"
MESSAGE_SCHEMA = f"{MESSAGE_POSITION_SCHEMA}, broker_time timestamp, payload binary"
PRESSURE_ROW_SCHEMA = "row_no bigint, sensor_id bigint, pressure double"
PRESSURE_CHANGE_SCHEMA = "change_id bigint, sensor_id bigint, changed_at timestamp, is_deleted boolean, pressure double"
REGISTRY_TABLE_SCHEMA = (
    "schema_id bigint, subject_name string, subject_version int, schema_json string"
)
POINT_WRITE_SCHEMA = (
    "write_id bigint, measurement string, point_time timestamp, "
    "tag_set array<struct<tag_key: string, tag_value: string>>, "
    "float_fields array<struct<field_key: string, field_value: double>>, "
    "int_fields array<struct<field_key: string, field_value: bigint>>"
)

TABLE_SCHEMAS = {
    "archived_readings": READING,
    "reading_messages": MESSAGE_SCHEMA,
    "relay_messages": MESSAGE_SCHEMA,
    "smoke_messages": MESSAGE_SCHEMA,
    "writer_schemas": REGISTRY_TABLE_SCHEMA,
    "schema_registrations": "schema_id bigint, registered_at timestamp",
    "sensor_pressure": PRESSURE_ROW_SCHEMA,
    "pressure_changes": PRESSURE_CHANGE_SCHEMA,
    "point_writes": POINT_WRITE_SCHEMA,
    "spooled_lines": "line_id bigint, line_text string",
    "sensor_info": (
        "sensor_id bigint, sensor_model string, managed_by string, "
        "zone_id bigint, east_m int, north_m int"
    ),
    "site_zones": "zone_id bigint, parent_zone_id bigint, zone_kind string, zone_name string",
    "sensor_inspections": (
        "inspection_id bigint, sensor_id bigint, inspected_on date, faulty boolean"
    ),
}
