"""Signal features over the life of each tool, from one tool change in the operators' notes to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lathe.functions.validate import is_well_formed_line, line_parts
from lathe.operators.asof import with_latest_event
from lathe.operators.messages import KEY
from lathe.operators.summaries import features, merged_parts, summarise

#: How operators write that a tool was changed.
TOOL_CHANGE = "换刀"
#: Milliseconds that one task puts in order, a little over an hour.
SPAN = 1 << 22


def tool_changes(notes: DataFrame, words: str = TOOL_CHANGE) -> DataFrame:
    """``ts_ms`` of every tool change, once each."""
    return notes.where(F.col("value").contains(words)).select("ts_ms").distinct()


def tool_life_features(signals: DataFrame, notes: DataFrame) -> DataFrame:
    """One row per tool life with a reading: its number, start, end and the features of its readings.

    A reading belongs to the latest change not after it; readings before the first change are life 0.  The last life has
    no end.  Copies of a message count once.
    """
    reading = line_parts("value")["reading"].try_cast("double")
    readings = signals.where(is_well_formed_line("value")).select(*KEY, "ts_ms", reading.alias("value")).distinct()
    changes = tool_changes(notes)
    placed = with_latest_event(summarise(readings, ["ts_ms"]), changes, "ts_ms", SPAN)
    ends = with_latest_event(changes, changes, "ts_ms", SPAN).select((F.col("event_no") - 1).alias("life"), F.col("ts_ms").alias("ended_ms"))
    lives = placed.groupBy(F.col("event_no").alias("life"), F.col("event_time").alias("started_ms")).agg(*merged_parts())
    return lives.join(ends, "life", "left").select("life", "started_ms", "ended_ms", "readings", *features())
