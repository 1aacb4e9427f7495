"""Mergeable summaries of readings: features of any span follow from the summaries of its parts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

#: Size of quantile sketches; ranks are off by about 0.1 % of the readings.
SKETCH_SIZE = 2000
PARTS = {"readings": F.sum, "total": F.sum, "squares": F.sum, "lowest": F.min, "highest": F.max}


def summarise(rows: DataFrame, keys: list[str], value: str = "value", sketch: bool = False) -> DataFrame:
    """One summary per group of ``keys``; with ``sketch`` it can also give quantiles."""
    v = F.col(value)
    parts = [F.count(v).alias("readings"), F.sum(v).alias("total"), F.sum(v * v).alias("squares"),
             F.min(v).alias("lowest"), F.max(v).alias("highest")]
    return rows.groupBy(*keys).agg(*parts, *([F.kll_sketch_agg_double(v, SKETCH_SIZE).alias("sketch")] if sketch else []))


def merged_parts(over: WindowSpec | None = None, sketch: bool = False) -> list[Column]:
    """Aggregates that merge summaries, of a group or (``over``) of a window."""
    merged = {c: f(c) for c, f in PARTS.items()} | ({"sketch": F.kll_merge_agg_double("sketch")} if sketch else {})
    return [(m.over(over) if over else m).alias(c) for c, m in merged.items()]


def features() -> list[Column]:
    """Mean, minimum, maximum and root mean square (not centred) of a summary."""
    return [(F.col("total") / F.col("readings")).alias("average_value"), F.col("lowest").alias("min_value"),
            F.col("highest").alias("max_value"), F.sqrt(F.col("squares") / F.col("readings")).alias("root_mean_square")]
