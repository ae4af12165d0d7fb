"""Rollups over the site hierarchy, which may be deep and may contain accidental cycles."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberline.operators.fleet import with_reading_totals
from emberline.workspace import materialize, temporary_tables

_AGGREGATIONS = {
    "covered_zones": F.sum,
    "sensors": F.sum,
    "readings": F.sum,
    "total": F.sum,
    "max_value": F.max,
}


def roll_up_zones(
    zones: DataFrame, sensors: DataFrame, readings: DataFrame
) -> DataFrame:
    """Aggregate zones, sensors and usable readings over each zone and all its descendants."""
    direct_totals = (
        with_reading_totals(sensors, readings)
        .groupBy("zone_id")
        .agg(
            F.count("*").alias("sensors"),
            F.sum("readings").alias("readings"),
            F.sum("total").alias("total"),
            F.max("max_value").alias("max_value"),
        )
    )
    nodes = zones.join(direct_totals, "zone_id", "left").withColumn(
        "covered_zones", F.lit(1)
    )
    return _compute_subtree_totals(nodes).select(
        "zone_id",
        "covered_zones",
        F.zeroifnull("sensors").alias("sensors"),
        F.zeroifnull("readings").alias("readings"),
        (F.col("total") / F.col("readings")).alias("mean_value"),
        "max_value",
    )


def _compute_subtree_totals(nodes: DataFrame) -> DataFrame:
    """Aggregate subtrees by pointer doubling in log(depth) passes, without a transitive closure.

    After k passes, a zone holds the totals of all zones fewer than 2**k levels below it, `above` is
    its ancestor 2**k levels up, and `lowest` is the minimum id on that path. A zone with no incoming
    pointers is complete. Zones that keep incoming pointers indefinitely are part of a cycle.
    """
    ancestor_id = F.col("parent_zone_id").alias("above")
    min_id = F.col("zone_id").alias("lowest")
    with temporary_tables(nodes.sparkSession) as save:
        initial_state = save(
            nodes.select("zone_id", ancestor_id, min_id, *_AGGREGATIONS)
        )
        state, previous_active_count = initial_state, None
        while True:
            state = save(_double_pointers(state))
            active_count, updated_count = state.agg(
                F.count_if("pointed_at"), F.count_if("lowered")
            ).first()
            if not active_count:
                return materialize(state)
            if active_count == previous_active_count and not updated_count:
                return materialize(_with_cycle_totals(state, initial_state))
            previous_active_count = active_count


def _double_pointers(state: DataFrame) -> DataFrame:
    """Propagate each zone's totals to its current ancestor, then double the pointer distance."""
    ancestor_id = F.col("above")
    min_id = F.col("lowest")
    ancestor_min_id = F.col("loop")
    totals = (
        state.select("zone_id", *_AGGREGATIONS)
        .union(state.select(ancestor_id, *_AGGREGATIONS))
        .groupBy("zone_id")
        .agg((F.count("*") > 1).alias("pointed_at"), *_build_aggregate_columns())
    )
    ancestors = state.select("zone_id", ancestor_id, min_id).toDF(
        "above", "farther", "loop"
    )
    return (
        state.select("zone_id", ancestor_id, min_id)
        .join(ancestors, "above", "left")
        .select(
            "zone_id",
            F.col("farther").alias("above"),
            F.least(min_id, ancestor_min_id).alias("lowest"),
            (ancestor_min_id < min_id).alias("lowered"),
            ancestor_min_id,
        )
        .join(totals, "zone_id")
    )


def _with_cycle_totals(state: DataFrame, initial_state: DataFrame) -> DataFrame:
    """Assign each zone in a cycle the totals of that cycle and all its descendants.

    At this stage, all those zones point into the cycle, and `loop` is the cycle's minimum zone id.
    """
    cycle_totals = (
        state.select("zone_id", "loop")
        .join(initial_state, "zone_id")
        .groupBy("loop")
        .agg(*_build_aggregate_columns())
    )
    cycle_zones = (
        state.filter("pointed_at").select("zone_id", "loop").join(cycle_totals, "loop")
    )
    return cycle_zones.drop("loop").unionByName(
        state.filter(~F.col("pointed_at")).select("zone_id", *_AGGREGATIONS)
    )


def _build_aggregate_columns() -> list[Column]:
    return [agg_fn(name).alias(name) for name, agg_fn in _AGGREGATIONS.items()]
