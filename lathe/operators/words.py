"""Word statistics over free-text messages (``topic, partition, offset, ts_ms, value``).

Words are split on U+0020 only, empty pieces dropped, case kept.  A message counts once however
many copies of its row a dump holds.  Counting is a hash aggregate with map-side combining, so a
very frequent word costs one partial row per task.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lathe.functions.text import is_not_blank, words
from lathe.operators.messages import dedupe_messages


def not_blank(messages: DataFrame) -> DataFrame:
    """Messages whose value holds a character above U+0020; values are not trimmed."""
    return messages.filter(is_not_blank("value"))


def message_words(messages: DataFrame, keys: list[str] | None = None, dedupe: bool = True) -> DataFrame:
    """One row per word occurrence, with ``keys`` columns kept (default none)."""
    keys = keys or []
    extra = [k for k in keys if k not in ("topic", "partition", "offset")]
    src = dedupe_messages(messages, [*extra, "value"]) if dedupe else messages
    return src.select(*keys, F.explode(words("value")).alias("word"))


def word_counts(messages: DataFrame, keys: list[str] | None = None, dedupe: bool = True) -> DataFrame:
    """Occurrences of each word (per ``keys`` group when given)."""
    keys = keys or []
    return message_words(messages, keys, dedupe).groupBy(*keys, "word").agg(F.count(F.lit(1)).alias("count"))


def top_words(messages: DataFrame, k: int = 20) -> DataFrame:
    """The k most frequent words of each topic, by count then word: ``topic, rank, word, count``.

    ``row_number() <= k`` lets Spark run a partial per-topic limit before the shuffle, so the
    per-topic window sees at most k rows per task rather than the whole vocabulary.
    """
    counts = word_counts(messages, ["topic"])
    w = Window.partitionBy("topic").orderBy(F.desc("count"), F.asc("word"))
    return (
        counts.withColumn("rank", F.row_number().over(w).cast("int"))
        .filter(F.col("rank") <= k)
        .select("topic", "rank", "word", "count")
    )


def approx_distinct_words(messages: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per topic: an estimate of the distinct words (HyperLogLog++) and the exact occurrences."""
    return (
        message_words(messages, ["topic"])
        .groupBy("topic")
        .agg(F.approx_count_distinct("word", rsd).alias("distinct_words"), F.count(F.lit(1)).alias("words"))
    )


def heavy_hitters(messages: DataFrame, share: float = 0.01, slack: float = 0.001) -> DataFrame:
    """Words making up at least ``share`` of all occurrences, with estimated counts.

    Each task reduces its words to a Misra-Gries summary of ``ceil(2 / slack)`` counters, so a task
    ships a bounded number of rows whatever the vocabulary.  Summaries are mergeable: their sums
    undercount any word by at most ``slack / 2`` of all occurrences.  Words whose estimate reaches
    ``share - slack / 2`` are reported, so every word at ``share`` is found and none below
    ``share - slack`` is.
    """
    capacity = int(-(-2 // slack))
    occurrences = message_words(messages)

    # Both helpers are nested so that they travel to the Python workers by value.
    def _summarise(counts: pd.Series, capacity: int) -> pd.Series:
        """Misra-Gries reduction of exact counts to at most ``capacity`` counters.

        Every counter drops by the (capacity+1)-th largest count; counters that reach zero go.
        Each estimate then undercounts by at most ``total / (capacity + 1)``.
        """
        if len(counts) <= capacity:
            return counts
        top = counts.nlargest(capacity + 1)
        cut = top.iloc[-1]
        kept = top.iloc[:-1] - cut
        return kept[kept > 0]

    def summarise(batches):
        acc: pd.Series | None = None
        for pdf in batches:
            vc = pdf["word"].value_counts()
            acc = vc if acc is None else acc.add(vc, fill_value=0)
            if len(acc) > 4 * capacity:
                # Reducing early keeps memory bounded; the error bound still holds.
                acc = _summarise(acc, capacity)
        if acc is not None and len(acc):
            acc = _summarise(acc, capacity)
            yield pd.DataFrame({"word": acc.index.astype(str), "count": acc.values.astype("int64")})

    partial = occurrences.mapInPandas(summarise, "word string, count long")
    merged = partial.groupBy("word").agg(F.sum("count").alias("count"))
    # The total is a scalar subquery: Spark evaluates it once and inlines the value.
    total = occurrences.agg(F.count(F.lit(1))).scalar()
    return merged.filter(F.col("count") >= total * F.lit(share - slack / 2)).select("word", "count")
