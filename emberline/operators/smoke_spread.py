"""Grid-based spatiotemporal clustering of alerts into events, without an all-pairs comparison.

The site is divided into square cells small enough that any two sensors in a cell are within
`reach_m` of each other. A cell's alerts in consecutive time slots then form one session, regardless
of their number, and only neighbouring cells need to be checked for edges (Gan and Tao, 2015).
"""

from itertools import product
from math import isqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberline.functions.time import floor_to
from emberline.operators.components import connected_components
from emberline.operators.keys import join_dimension
from emberline.operators.readings import normalize_sensor_ids
from emberline.workspace import materialize

_CELL_SLOT_COLUMNS = ["cell_east", "cell_north", "slot"]


def cluster_smoke_events(
    alerts: DataFrame, sensors: DataFrame, slot_ms: int, reach_m: int
) -> DataFrame:
    """Return one row per alerting sensor and slot, with the origin and size of its event."""
    cell_size_m = isqrt(reach_m**2 // 2) + 1
    east = F.col("east_m").cast("bigint")
    north = F.col("north_m").cast("bigint")
    sensor_locations = sensors.dropna(subset=["east_m", "north_m"]).select(
        "sensor_id",
        F.struct(east.alias("east"), north.alias("north")).alias("place"),
        floor_to(east, cell_size_m).alias("cell_east"),
        floor_to(north, cell_size_m).alias("cell_north"),
    )
    alert_counts = materialize(
        normalize_sensor_ids(alerts)
        .groupBy(
            "sensor_id", floor_to(F.unix_millis("alert_time"), slot_ms).alias("slot")
        )
        .agg(F.count("*").alias("alerts"))
        .join(sensor_locations.hint("merge"), "sensor_id")
    )
    cells = materialize(_sessionize_cells(alert_counts, slot_ms))
    components = connected_components(
        _build_session_edges(cells, slot_ms, cell_size_m, reach_m)
    )

    members = materialize(
        alert_counts.join(cells.drop("places").hint("merge"), _CELL_SLOT_COLUMNS)
        .join(
            components.withColumnRenamed("node", "spell").hint("merge"), "spell", "left"
        )
        .select(
            "sensor_id",
            "slot",
            "alerts",
            F.coalesce("component", "spell").alias("event"),
        )
    )
    events = members.groupBy("event").agg(
        F.min(F.struct("slot", "sensor_id")).alias("origin"),
        F.count_distinct("sensor_id").alias("event_sensors"),
    )
    return join_dimension(members, materialize(events), "event", "inner").select(
        "sensor_id",
        F.timestamp_millis("slot").alias("slot_start"),
        "alerts",
        F.timestamp_millis("origin.slot").alias("origin_slot"),
        F.col("origin.sensor_id").alias("origin_sensor"),
        "event_sensors",
    )


def _sessionize_cells(alert_counts: DataFrame, slot_ms: int) -> DataFrame:
    """Return each cell and slot with its alert locations and session key (`spell`).

    The key is the cell plus the first slot of the consecutive run. Coordinates are whole metres,
    which bounds the number of distinct locations per cell.
    """
    slot = F.col("slot")
    cell_window = Window.partitionBy("cell_east", "cell_north").orderBy(slot)
    is_consecutive = F.lag(slot).over(cell_window).eqNullSafe(slot - slot_ms)
    session_key = F.struct(
        "cell_east", "cell_north", F.max("opening").over(cell_window).alias("slot")
    )
    return (
        alert_counts.groupBy(*_CELL_SLOT_COLUMNS)
        .agg(F.collect_set("place").alias("places"))
        .withColumn("opening", F.when(~is_consecutive, slot))
        .select(*_CELL_SLOT_COLUMNS, "places", session_key.alias("spell"))
    )


def _build_session_edges(
    cells: DataFrame, slot_ms: int, cell_size_m: int, reach_m: int
) -> DataFrame:
    """Link sessions in different cells that have alerts at most `reach_m` and one slot apart."""
    max_offset_m = (reach_m + cell_size_m - 1) // cell_size_m * cell_size_m
    axis_offsets = range(-max_offset_m, max_offset_m + 1, cell_size_m)
    # Edges are undirected, so only half of the directions need to be checked.
    offsets = [
        [dx, dy, dt]
        for dx, dy, dt in product(axis_offsets, axis_offsets, (-slot_ms, 0, slot_ms))
        if (dx, dy) > (0, 0)
    ]
    offset = F.explode(F.from_json(F.lit(str(offsets)), "array<array<bigint>>"))
    shifted_cells = cells.withColumn("move", offset).select(
        *(
            (F.col(name) + F.col("move")[axis]).alias(name)
            for axis, name in enumerate(_CELL_SLOT_COLUMNS)
        ),
        F.col("places").alias("other_places"),
        F.col("spell").alias("other"),
    )

    def is_within_radius(a: Column, b: Column) -> Column:
        dx = a["east"] - b["east"]
        dy = a["north"] - b["north"]
        return dx * dx + dy * dy <= reach_m**2

    has_nearby_pair = F.exists(
        "places", lambda a: F.exists("other_places", lambda b: is_within_radius(a, b))
    )
    # Force a sort-merge join: Spark estimates the size of `shifted_cells` from the compressed
    # `cells` table and would otherwise broadcast it.
    neighbours = cells.join(shifted_cells.hint("merge"), _CELL_SLOT_COLUMNS).filter(
        has_nearby_pair
    )
    return neighbours.select(F.col("spell").alias("node"), "other")
