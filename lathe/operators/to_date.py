"""Slot features over all readings to date, from stored summaries of each day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lathe.functions.times import epoch_millis_to_wall_clock
from lathe.functions.validate import is_well_formed_line, line_parts
from lathe.operators.messages import KEY
from lathe.operators.summaries import features, merged_parts, summarise
from lathe.streaming.sinks import read_output

SUMMARIES = ("time_slot float, readings long, total double, squares double, lowest double, highest double, sketch binary, day date")


def stored_summaries(spark: SparkSession, path: str) -> DataFrame:
    """The summaries under ``path``; none before the first day is added."""
    return read_output(spark, path, SUMMARIES)


def add_days(messages: DataFrame, path: str, zone: str = "+08:00") -> None:
    """Summarise the days of ``messages`` that ``path`` does not hold yet, and store them there.

    Give whole days: a day that is stored stays as it is, so adding it again changes nothing.  Copies of a message count
    once.
    """
    parts = line_parts("value")
    day = F.to_date(epoch_millis_to_wall_clock("ts_ms", zone))
    known = stored_summaries(messages.sparkSession, path).select("day").distinct()
    readings = (messages.where(is_well_formed_line("value"))
                .select(*KEY, day.alias("day"), parts["slot"].try_cast("float").alias("time_slot"), parts["reading"].try_cast("double").alias("value"))
                .join(known, "day", "left_anti").distinct())
    # A day has one row per slot, so it is one small file.
    summarise(readings, ["day", "time_slot"], sketch=True).repartition("day").write.mode("append").partitionBy("day").parquet(path)


def features_to_date(summaries: DataFrame) -> DataFrame:
    """Per day and slot with a reading on that day: features of the slot's readings of that day and all days before.

    ``median_value`` is approximate; about 0.1 % of the readings may lie between it and the median.
    """
    to_date = Window.partitionBy("time_slot").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return summaries.select("day", "time_slot", *merged_parts(to_date, sketch=True)).select(
        "day", "time_slot", "readings", *features(), F.kll_sketch_get_quantile_double("sketch", F.lit(0.5)).alias("median_value"))
