"""Operators over message dumps (``topic, partition, offset, ts_ms, value``).

A message is identified by ``(topic, partition, offset)``; a dump may hold exact copies of a row.

Order-dependent checks (retries, late stamps) need each message's predecessor by offset within its
topic partition.  A topic partition can hold a large share of all rows, so the window is never
partitioned by the topic partition alone: offsets are cut into fixed-width ranges
(``offsets_per_range``), each range is ordered on its own, and the last row of the nearest earlier
non-empty range is brought in from a small per-range summary.  Every window partition holds at
most ``offsets_per_range`` rows, however skewed the topic partitions are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lathe.functions.times import epoch_millis_to_wall_clock, format_epoch_millis
from lathe.functions.validate import is_well_formed_line, line_parts, line_problem, split_fields
from lathe.operators.readings import feature_aggregates

KEY = ["topic", "partition", "offset"]
DEFAULT_OFFSETS_PER_RANGE = 1 << 20


def dedupe_messages(messages: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per ``(topic, partition, offset)``, keeping the key and ``columns`` (default all).

    Copies of a message are identical rows, so a ``distinct`` over the kept columns collapses
    them.  Unlike ``dropDuplicates`` on the key it needs no per-group value buffers and plans as a
    hash aggregate; callers project derived columns first so only those are shuffled.
    """
    cols = columns if columns is not None else [c for c in messages.columns if c not in KEY]
    return messages.select(*KEY, *cols).distinct()


def decode_messages(messages: DataFrame, dedupe: bool = False) -> DataFrame:
    """Well-formed messages as ingest rows: key columns plus ``id``, ``date`` and ``value`` text.

    Decoding is per row, so with ``dedupe`` the copies are collapsed after it, on the short
    decoded columns of the well-formed messages only.
    """
    p = line_parts("value")
    decoded = (
        messages.filter(is_well_formed_line("value"))
        .select(*KEY, p["slot"].alias("id"), p["token"].alias("date"), p["reading"].alias("value"))
    )
    return decoded.distinct() if dedupe else decoded


def quarantine_messages(messages: DataFrame, dedupe: bool = False) -> DataFrame:
    """Messages whose value is not a well-formed reading line, with the first reason."""
    bad = (
        messages.select(*KEY, line_problem("value").alias("reason"))
        .filter(F.col("reason").isNotNull())
    )
    return bad.distinct() if dedupe else bad


def _ranged(messages: DataFrame, offsets_per_range: int, columns: list[str]) -> DataFrame:
    """Deduplicated messages (key, ``columns``) with their offset range.

    The ``distinct`` collapses copies map-side before its shuffle, so a message copied many times
    costs one row per task; the per-range window then shuffles distinct messages only, at most
    ``offsets_per_range`` per range.
    """
    # Explicit not-null keys give both uses of the result the same plan, so the scan and shuffle are shared.
    return messages.filter(" and ".join(f"`{c}` is not null" for c in KEY)).select(
        *KEY, *columns, F.floor(F.col("offset") / F.lit(offsets_per_range)).alias("range_id")).distinct()


def retried_messages(messages: DataFrame, offsets_per_range: int = DEFAULT_OFFSETS_PER_RANGE) -> DataFrame:
    """Messages whose non-null value equals that of the message at the next smaller offset."""
    ranged = _ranged(messages, offsets_per_range, ["value"])
    w = Window.partitionBy("topic", "partition", "range_id").orderBy("offset")
    local = ranged.select(
        "topic", "partition", "range_id", "offset", "value",
        F.lag("offset").over(w).alias("prev_offset"),
        F.lag("value").over(w).alias("prev_value"),
        F.lead("offset").over(w).alias("next_offset"),
    )
    # The last message of each non-empty range, handed to the next non-empty range.
    wr = Window.partitionBy("topic", "partition").orderBy("range_id")
    tails = (
        local.filter(F.col("next_offset").isNull())
        .select("topic", "partition", "range_id",
                F.lag(F.struct("offset", "value")).over(wr).alias("prev_tail"))
    )
    joined = local.join(tails, ["topic", "partition", "range_id"], "left")
    prev_offset = F.coalesce(F.col("prev_offset"), F.col("prev_tail.offset"))
    prev_value = F.when(F.col("prev_offset").isNotNull(), F.col("prev_value")).otherwise(F.col("prev_tail.value"))
    return (
        joined.select("topic", "partition", "offset", prev_offset.alias("previous_offset"),
                      prev_value.alias("prev_v"), "value")
        .filter(F.col("value").isNotNull() & (F.col("value") == F.col("prev_v")))
        .select("topic", "partition", "offset", "previous_offset", "value")
    )


def late_messages(messages: DataFrame, offsets_per_range: int = DEFAULT_OFFSETS_PER_RANGE) -> DataFrame:
    """Messages stamped earlier than the latest stamp among smaller offsets of their partition."""
    ranged = _ranged(messages, offsets_per_range, ["ts_ms"])
    w = (Window.partitionBy("topic", "partition", "range_id").orderBy("offset")
         .rowsBetween(Window.unboundedPreceding, -1))
    local = ranged.select(
        "topic", "partition", "range_id", "offset", "ts_ms", F.max("ts_ms").over(w).alias("local_max"),
    )
    # Copies don't change a maximum, so the raw messages will do.
    range_id = F.floor(F.col("offset") / F.lit(offsets_per_range)).alias("range_id")
    per_range = messages.select("topic", "partition", range_id, "ts_ms").groupBy("topic", "partition", "range_id").agg(F.max("ts_ms").alias("range_max"))
    wr = (Window.partitionBy("topic", "partition").orderBy("range_id")
          .rowsBetween(Window.unboundedPreceding, -1))
    before = per_range.select("topic", "partition", "range_id", F.max("range_max").over(wr).alias("earlier_max"))
    joined = local.join(before, ["topic", "partition", "range_id"], "left")
    prior = F.greatest(F.col("local_max"), F.col("earlier_max"))
    return (
        joined.select("topic", "partition", "offset", "ts_ms", (prior - F.col("ts_ms")).alias("lateness_ms"))
        .filter(F.col("lateness_ms") > 0)
    )


def partition_offset_summary(messages: DataFrame) -> DataFrame:
    """Per topic partition: count, offset range, missing offsets, stamp range and null values."""
    slim = messages.select(*KEY, "ts_ms", F.col("value").isNull().alias("null_value"))
    return (
        dedupe_messages(slim)
        .groupBy("topic", "partition")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.min("offset").alias("min_offset"),
            F.max("offset").alias("max_offset"),
            F.min("ts_ms").alias("min_ts_ms"),
            F.max("ts_ms").alias("max_ts_ms"),
            F.count_if("null_value").alias("null_values"),
        )
        .select(
            "topic", "partition", "messages", "min_offset", "max_offset",
            (F.col("max_offset") - F.col("min_offset") + 1 - F.col("messages")).alias("missing"),
            "min_ts_ms", "max_ts_ms", "null_values",
        )
    )


def format_message_times(messages: DataFrame, zone: str = "Asia/Shanghai",
                         pattern: str = "yyyy-MM-dd HH:mm:ss") -> DataFrame:
    """Each message with ``ts_text``, its stamp as wall clock in ``zone``."""
    return messages.select("topic", "partition", "offset", "ts_ms",
                           format_epoch_millis("ts_ms", zone, pattern).alias("ts_text"))


def typed_readings(messages: DataFrame, dedupe: bool = False) -> DataFrame:
    """Well-formed messages as ``topic, time_slot float, value double`` (copies collapsed with ``dedupe``)."""
    p = line_parts("value")
    typed = messages.filter(is_well_formed_line("value")).select(
        *KEY,
        p["slot"].try_cast("float").alias("time_slot"),
        p["reading"].try_cast("double").alias("value"),
    )
    return (typed.distinct() if dedupe else typed).select("topic", "time_slot", "value")


def topic_slot_features(messages: DataFrame) -> DataFrame:
    """Per topic and slot: reading features and the number of messages, each message once."""
    return (
        typed_readings(messages, dedupe=True)
        .groupBy("topic", "time_slot")
        .agg(*feature_aggregates("value"), F.count(F.lit(1)).alias("messages"))
    )


def hour_counts(messages: DataFrame, zone: str = "+08:00", dedupe: bool = False) -> DataFrame:
    """Messages and malformed messages per topic and hour of their own stamp (wall clock in zone).

    A value is malformed here when it is null or does not split into two tab-separated fields.
    """
    hour_ms = F.floor(F.col("ts_ms") / F.lit(3_600_000)) * F.lit(3_600_000)
    bad = F.col("value").isNull() | (F.size(split_fields("value")) < 2)
    flagged = messages.select(*KEY, epoch_millis_to_wall_clock(hour_ms, zone).alias("hour_start"), bad.alias("bad"))
    return (
        (flagged.distinct() if dedupe else flagged)
        .groupBy("topic", "hour_start")
        .agg(F.count(F.lit(1)).alias("messages"), F.count_if("bad").alias("malformed"))
    )
