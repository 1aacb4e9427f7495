"""Numbering the turns of conversations of any length."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Turn numbers are cut into stretches of this length, so a very long conversation is numbered by many tasks.
STRETCH = 1024


def with_positions(turns: DataFrame) -> DataFrame:
    """Add ``position``: 1, 2, ... within ``conv_id`` by ``turn`` (nulls first), then ``role`` and ``text``.

    Rows with a null ``conv_id`` belong to no conversation and are left out.  Rows that are equal in all of
    these columns keep any order among themselves.
    """
    stretch = F.coalesce(F.floor(F.col("turn") / STRETCH), F.lit(-(1 << 60)))
    rows = turns.where("conv_id is not null").withColumn("_stretch", stretch)
    order = Window.partitionBy("conv_id", "_stretch").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    before = Window.partitionBy("conv_id").orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy("conv_id", "_stretch").agg(F.count("*").alias("n"))
              .select("conv_id", "_stretch", F.sum("n").over(before).alias("_start")).where("_start is not null"))
    return (rows.withColumn("position", F.row_number().over(order).cast("long"))
            .join(starts, ["conv_id", "_stretch"], "left")
            .withColumn("position", F.col("position") + F.coalesce("_start", F.lit(0))).drop("_stretch", "_start"))
