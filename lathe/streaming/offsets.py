"""Duplicate removal that remembers ranges of received offsets instead of every message.

Offsets of a topic partition arrive nearly without gaps, so what has arrived is a few unbroken ranges.  Each micro-batch reads
the ranges that the batch before left, passes on the messages outside of them, and writes the ranges anew.  Both outputs go to
a folder per batch, so a batch that is run again after a stop replaces its own output and finds the same ranges.

Offsets are dealt into blocks.  Messages are looked up, and neighbouring offsets joined, inside a block first, so a partition
that carries most of a topic is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lathe.operators.messages import KEY
from lathe.session import stored
from lathe.streaming.sinks import _write_batch, read_output

BLOCK = 1 << 16
SOURCE = ["topic", "partition"]
RANGES = "topic string, partition int, first_offset long, last_offset long, deliveries long"


def joined_ranges(ranges: DataFrame, keys: list[str]) -> DataFrame:
    """Ranges of equal ``keys`` that overlap or touch, as one; deliveries add up."""
    before = Window.partitionBy(*keys).orderBy("first_offset", "last_offset")
    reached = F.max("last_offset").over(before.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(F.col("first_offset") > reached + 1, F.lit(True)).cast("int")
    return (ranges.withColumn("_apart", apart)
            .withColumn("_island", F.sum("_apart").over(before.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy(*keys, "_island").agg(F.min("first_offset").alias("first_offset"), F.max("last_offset").alias("last_offset"),
                                           F.sum("deliveries").alias("deliveries")).drop("_island"))


def _block(offset: str) -> F.Column:
    return F.floor(F.col(offset) / BLOCK)


def unseen(messages: DataFrame, ranges: DataFrame) -> DataFrame:
    """The rows of ``messages`` (each offset once) that lie outside ``ranges``."""
    messages = messages.withColumn("_block", _block("offset"))
    touched = messages.select(*SOURCE, "_block").distinct()
    parts = (ranges.select(*SOURCE, "first_offset", "last_offset", F.explode(F.sequence(_block("first_offset"), _block("last_offset"))).alias("_block"))
             .join(touched, [*SOURCE, "_block"], "left_semi"))
    marks = messages.withColumn("_at", F.col("offset")).unionByName(
        parts.select(*SOURCE, "_block", F.col("first_offset").alias("_at"), F.col("last_offset").alias("_last")), allowMissingColumns=True)
    so_far = Window.partitionBy(*SOURCE, "_block").orderBy("_at", F.col("_last").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    return (marks.withColumn("_reached", F.max("_last").over(so_far))
            .where(F.col("offset").isNotNull() & (F.col("_reached").isNull() | (F.col("_reached") < F.col("offset"))))
            .drop("_block", "_at", "_last", "_reached"))


def ranges_after(spark: SparkSession, path: str, batch_id: int) -> DataFrame:
    """Ranges received up to and including a batch."""
    return read_output(spark, f"{path}/ranges", f"{RANGES}, batch_id long").where(F.col("batch_id") == batch_id).drop("batch_id")


def start_exactly_once_copy(stream: DataFrame, path: str, checkpoint: str, trigger: Mapping | None = None) -> StreamingQuery:
    """Copy messages to ``path/messages``, each ``(topic, partition, offset)`` once however late it is repeated.

    ``path/ranges`` keeps the received ranges after each batch.  Its size grows with the number of gaps, not of messages.
    """
    rest = [c for c in stream.columns if c not in KEY]

    def each(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        known = ranges_after(spark, path, batch_id - 1)
        arrived = stored(batch.groupBy(*KEY).agg(F.first(F.struct(*rest)).alias("_rest"), F.count("*").alias("deliveries")), "arrived")
        _write_batch(unseen(arrived, known).select(*KEY, "_rest.*"), batch_id, f"{path}/messages")
        offsets = arrived.select(*SOURCE, _block("offset").alias("_block"), F.col("offset").alias("first_offset"), F.col("offset").alias("last_offset"), "deliveries")
        new = joined_ranges(offsets, [*SOURCE, "_block"]).drop("_block")
        _write_batch(joined_ranges(known.unionByName(new), SOURCE), batch_id, f"{path}/ranges")

    return (stream.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
            .trigger(**dict(trigger or {"processingTime": "5 seconds"})).start())


def received_ranges(spark: SparkSession, path: str) -> DataFrame:
    """Unbroken ranges of offsets received so far: ``messages`` in each, and ``repeats``, deliveries beyond the first."""
    last = read_output(spark, f"{path}/ranges", f"{RANGES}, batch_id long").agg(F.max("batch_id")).first()[0]
    messages = F.col("last_offset") - F.col("first_offset") + 1
    return ranges_after(spark, path, -1 if last is None else last).select(
        *SOURCE, "first_offset", "last_offset", messages.alias("messages"), (F.col("deliveries") - messages).alias("repeats"))
