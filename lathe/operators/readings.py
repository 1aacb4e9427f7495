"""Operators over the readings table (``id string, date string, value string``).

``id`` is the time slot (one digit), ``date`` the time token and ``value`` the first reading of a
line.  The per-slot features are one hash aggregate with partial (map-side) aggregation, so a hot
slot costs no more than any other: each task ships one partial row per slot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lathe.functions.validate import is_well_formed_reading_row, readings_row_problem

FEATURE_COLUMNS = ["time_slot", "average_value", "min_value", "max_value", "root_mean_square"]


def quarantine_readings(readings: DataFrame) -> DataFrame:
    """Rows that would fail conversion, unchanged, with the first ``reason`` that applies."""
    return (
        readings.select("id", "date", "value", readings_row_problem().alias("reason"))
        .filter(F.col("reason").isNotNull())
    )


def well_formed_readings(readings: DataFrame) -> DataFrame:
    """Rows of the readings table that convert; repeated rows are kept."""
    return readings.filter(is_well_formed_reading_row())


def cast_readings(readings: DataFrame) -> DataFrame:
    """Typed readings ``time_slot float, date double, value double`` of the well-formed rows."""
    return well_formed_readings(readings).select(
        F.col("id").try_cast("float").alias("time_slot"),
        F.col("date").try_cast("double").alias("date"),
        F.col("value").try_cast("double").alias("value"),
    )


def distinct_slots(readings: DataFrame) -> DataFrame:
    """Distinct time slots of the well-formed rows, with how many rows carry each."""
    return (
        cast_readings(readings)
        .groupBy("time_slot")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def filter_slot(readings: DataFrame, slot: float = 8) -> DataFrame:
    """Typed readings of one time slot (the slot is compared as a number)."""
    if float(slot).is_integer():
        readings = readings.filter(F.col("id") == str(int(slot)))  # reaches the scan; ids of good rows are one digit
    return cast_readings(readings).filter(F.col("time_slot") == F.lit(float(slot)).cast("float"))


def feature_aggregates(value: str = "value") -> list[Column]:
    """Mean, minimum, maximum and root mean square (not centred) of a reading column."""
    v = F.col(value)
    return [
        (F.sum(v) / F.count(v)).alias("average_value"),
        F.min(v).alias("min_value"),
        F.max(v).alias("max_value"),
        F.sqrt(F.sum(v * v) / F.count(v)).alias("root_mean_square"),
    ]


def slot_features(typed: DataFrame, keys: list[str] | None = None, value: str = "value") -> DataFrame:
    """One feature row per group of ``keys`` (default the time slot) of typed readings."""
    keys = keys or ["time_slot"]
    return typed.groupBy(*keys).agg(*feature_aggregates(value))


def readings_features(readings: DataFrame) -> DataFrame:
    """Per-slot features of the text readings table, malformed rows left out."""
    return slot_features(cast_readings(readings)).select(*FEATURE_COLUMNS)


def slot_percentiles(typed: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate median and 95th percentile of readings per slot, with the exact count.

    ``percentile_approx`` keeps a mergeable sketch per group, so the aggregate is partial on the
    map side like any other; its rank error is at most ``n / accuracy``.
    """
    q = F.percentile_approx("value", [0.5, 0.95], accuracy)
    return (
        typed.groupBy("time_slot")
        .agg(q.alias("q"), F.count(F.lit(1)).alias("n"))
        .select("time_slot", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"), "n")
    )


def preview(df: DataFrame, rows: int = 3) -> DataFrame:
    """Any ``rows`` rows of a table, as a quick look after a write."""
    return df.limit(rows)


def dedupe_features(archive: DataFrame) -> DataFrame:
    """Distinct feature rows: exact copies collapse, rows differing in any column are kept."""
    return archive.select(*FEATURE_COLUMNS).distinct()


def merge_features(archive: DataFrame, fresh: DataFrame, key: str = "time_slot") -> DataFrame:
    """Archive after an upsert: the fresh rows plus the distinct archive rows of other slots.

    The fresh side has one row per slot (at most ten), so the anti join broadcasts it; Spark's
    planner checks its size against ``spark.sql.autoBroadcastJoinThreshold``.
    """
    kept = dedupe_features(archive).join(fresh.select(key), on=key, how="left_anti")
    return fresh.select(*FEATURE_COLUMNS).unionByName(kept)
