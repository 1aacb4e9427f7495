"""Streaming jobs over message topics and game rows.

Each ``start_*`` function takes a streaming DataFrame and output locations, starts the query and
returns it (or several).  ``trigger`` defaults to the 5-second micro-batches of the signal line;
pass ``{"availableNow": True}`` to consume what is there and stop.

Copies of a message (same topic, partition and offset) are dropped with streaming deduplication
on that key.  Its state grows with the number of messages; with a Kafka source, where an offset
is unique by construction, pass ``dedupe=False``.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lathe.functions.times import epoch_millis_to_wall_clock, format_wall_clock
from lathe.functions.validate import is_well_formed_line, line_parts
from lathe.operators import games as G
from lathe.operators import messages as M
from lathe.operators import readings as R
from lathe.operators.words import message_words
from lathe.streaming.partitions import start_partitioned_append
from lathe.streaming.sinks import start_changelog, start_per_batch

FIVE_SECONDS = {"processingTime": "5 seconds"}


def dedupe_stream(stream: DataFrame) -> DataFrame:
    """Streaming deduplication on the message key; its state holds keys only."""
    return stream.dropDuplicates(M.KEY)


def _source(stream: DataFrame, topic: str | None, dedupe: bool) -> DataFrame:
    s = stream.filter(F.col("topic") == topic) if topic else stream
    return dedupe_stream(s) if dedupe else s


def start_ingest(stream: DataFrame, table: str, checkpoint: str, quarantine_table: str | None = None,
                 topic: str | None = None, trigger: Mapping | None = None, path: str | None = None,
                 quarantine_path: str | None = None, dedupe: bool = True) -> list[StreamingQuery]:
    """Append decoded readings (``id, date, value``) of each micro-batch to catalog table ``table``.

    Malformed messages go to ``quarantine_table`` with topic, partition, offset and reason.  Both
    outputs are file sinks with their own checkpoints, which commit each micro-batch exactly once.
    """
    src = _source(stream, topic, dedupe)
    t = dict(trigger or FIVE_SECONDS)
    w = (M.decode_messages(src).select("id", "date", "value").writeStream
         .option("checkpointLocation", f"{checkpoint}/readings").trigger(**t))
    if path:
        w = w.option("path", path)
    queries = [w.toTable(table)]
    if quarantine_table:
        q = (M.quarantine_messages(src).writeStream
             .option("checkpointLocation", f"{checkpoint}/quarantine").trigger(**t))
        if quarantine_path:
            q = q.option("path", quarantine_path)
        queries.append(q.toTable(quarantine_table))
    return queries


def start_partitioned_ingest(stream: DataFrame, table: str, checkpoint: str, path: str, topic: str | None = None,
                             zone: str = "+08:00", trigger: Mapping | None = None,
                             dedupe: bool = True, writers_per_day: int = 8) -> StreamingQuery:
    """Append decoded readings to ``table``, partitioned by the day (in ``zone``) each message was stamped.

    New micro-batches add files to their day folders; existing partitions are never rewritten.  Folders that other jobs
    write beside them show up once ``register_partitions`` has run.
    """
    src = _source(stream, topic, dedupe)
    day = format_wall_clock(epoch_millis_to_wall_clock("ts_ms", zone), "yyyy-MM-dd")
    rows = src.filter(is_well_formed_line("value")).select(
        *[line_parts("value")[k].alias(n) for k, n in (("slot", "id"), ("token", "date"), ("reading", "value"))],
        day.alias("load_date"), (F.col("offset") % writers_per_day).alias("writer"),
    )
    # In live use nearly all of a batch has one day, so each day's rows go to several tasks.
    return start_partitioned_append(rows.repartition("load_date", "writer").drop("writer"), table, path, "load_date", checkpoint,
                                    trigger or FIVE_SECONDS)


def start_rate_limited_copy(stream: DataFrame, path: str, checkpoint: str, topic: str | None = None,
                            trigger: Mapping | None = None, dedupe: bool = True) -> StreamingQuery:
    """Copy a topic's messages (``partition, offset, ts_ms, value``) to parquet, exactly once.

    The rate cap is a property of the source (``maxOffsetsPerTrigger`` for Kafka,
    ``maxFilesPerTrigger`` for files); the trigger sets the batch interval.
    """
    src = _source(stream, topic, dedupe).select("partition", "offset", "ts_ms", "value")
    return (src.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
            .trigger(**dict(trigger or FIVE_SECONDS)).start())


def slot_feature_state(stream: DataFrame, topic: str | None = None, dedupe: bool = True) -> DataFrame:
    """Running per-slot features of the well-formed messages (a streaming aggregate)."""
    typed = M.typed_readings(_source(stream, topic, dedupe))
    return R.slot_features(typed).select(*R.FEATURE_COLUMNS)


def standings_state(games: DataFrame, start: str = G.DEFAULT_START, end: str = G.DEFAULT_END) -> DataFrame:
    """Running standings over game rows inside the range (a streaming aggregate)."""
    outcomes = G.game_outcomes(G.filter_time_range(games.select("time", "game"), start, end))
    return G.win_rates(G.team_tally(outcomes))


def word_total_state(stream: DataFrame, topics: list[str] | None = None, dedupe: bool = True) -> DataFrame:
    """Running count of every word (a streaming aggregate)."""
    s = stream.filter(F.col("topic").isin(topics)) if topics else stream
    s = dedupe_stream(s) if dedupe else s
    return message_words(s, dedupe=False).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def hourly_count_state(stream: DataFrame, zone: str = "+08:00", dedupe: bool = True) -> DataFrame:
    """Running message and malformed counts per topic and hour of the message stamp.

    No watermark: a message counts in its own hour however late it arrives.  State holds one row
    per topic and hour.
    """
    return M.hour_counts(dedupe_stream(stream) if dedupe else stream, zone)


def start_running(state: DataFrame, path: str, checkpoint: str, trigger: Mapping | None = None) -> StreamingQuery:
    """Keep a streaming aggregate's current rows in a changelog at ``path``."""
    return start_changelog(state, path, checkpoint, dict(trigger or FIVE_SECONDS))


def start_batch_word_counts(stream: DataFrame, path: str, checkpoint: str, topics: list[str] | None = None,
                            trigger: Mapping | None = None, dedupe: bool = True) -> StreamingQuery:
    """Word counts of each micro-batch alone under ``path/batch_id=<n>``; empty batches write nothing."""
    s = stream.filter(F.col("topic").isin(topics)) if topics else stream
    s = dedupe_stream(s) if dedupe else s

    def counts(batch: DataFrame) -> DataFrame:
        return message_words(batch, dedupe=False).groupBy("word").agg(F.count(F.lit(1)).alias("count"))

    return start_per_batch(s, counts, path, checkpoint, dict(trigger or {"processingTime": "2 seconds"}))


def register_partitions(spark: SparkSession, table: str) -> None:
    """Register day folders of a partitioned ingest table with the catalog."""
    spark.catalog.recoverPartitions(table)
