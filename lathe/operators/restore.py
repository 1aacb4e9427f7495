"""Readings that capture files hold but the readings table has lost."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lathe.functions.validate import is_well_formed_line, line_parts
from lathe.operators.captures import is_data_line, is_hidden

#: A reading that is missing more often than this is written by several tasks.
COPIES_PER_TASK = 100_000


def lost_readings(lines: DataFrame, readings: DataFrame) -> DataFrame:
    """Each ``date`` and ``value`` that the files hold more often than the table, with both counts and ``missing``.

    Files count a line once per place; the table counts every row.  Dates and values are compared as text.  Both sides are
    counted before they meet, so a reading that fills much of either side is one row in the join.
    """
    part = line_parts("line")
    placed = (lines.where(~is_hidden("file_path") & is_data_line("line") & is_well_formed_line("line"))
              .select("file_path", "line_no", part["slot"].alias("id"), part["token"].alias("date"), part["reading"].alias("value")).distinct())
    in_files = placed.groupBy("id", "date", "value").agg(F.count("*").alias("in_files"))
    in_table = readings.groupBy("date", "value").agg(F.count("*").alias("found"))
    both = in_files.join(in_table, ["date", "value"], "left").withColumn("in_table", F.coalesce("found", F.lit(0)))
    return (both.where("in_files > in_table")
            .select("id", "date", "value", "in_files", "in_table", (F.col("in_files") - F.col("in_table")).alias("missing")))


def missing_rows(lost: DataFrame) -> DataFrame:
    """``id``, ``date`` and ``value`` of every lost reading, as often as it is missing."""
    step = F.lit(COPIES_PER_TASK).cast("long")
    starts = F.sequence(F.lit(0).cast("long"), F.col("missing") - 1, step)
    blocks = lost.select("id", "date", "value", "missing", F.explode(starts).alias("start")).repartition("date", "value", "start")
    copies = F.array_repeat(F.lit(True), F.least(F.col("missing") - F.col("start"), step).cast("int"))
    return blocks.select("id", "date", "value", F.explode(copies).alias("copy")).drop("copy")
