"""Mixing sources to target weights with hash-threshold histograms.

Each source has a budget of words.  Documents get a fixed pseudo-random position (a hash), and a source's
mix is every document whose position lies below a threshold.  The threshold is found without sorting:
words are summed per source and hash cell, the cell where the running sum passes the budget is the
boundary, and only that cell is divided again.  After four levels the boundary cell is one 48-bit hash
prefix, in practice one document, which is taken in part, so a source's total meets its target to within
a few words.  Selections are nested: a larger budget keeps everything that a smaller one had.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lathe.llm.storage import stored
from lathe.operators.sequence import with_global_offsets
from lathe.sources.tables import read_table

CELL_BITS = 12
LEVELS = 4


def word_count(text: str | Column) -> Column:
    """Number of words ``[^\\x20\\x09-\\x0D]+`` (null: 0)."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def capped_targets(sources: DataFrame, budget_share: float, cap: float) -> DataFrame:
    """Add ``target``: each source's share of the budget by ``weight``, none above ``cap`` x its size.

    ``sources`` has ``source_size`` and ``weight`` (positive), one row per source.  The budget is
    ``budget_share`` x all sizes; what capped sources leave is shared among the others by weight.  Only
    two sums per pass reach the driver.  Where every source is capped, all targets are their caps.
    """
    limit = F.col("source_size") * cap
    budget = budget_share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    level, capped = 0.0, -1
    while True:
        full = F.col("weight") * level >= limit
        spent, open_weight, now = sources.agg(
            F.coalesce(F.sum(F.when(full, limit)), F.lit(0.0)),
            F.coalesce(F.sum(F.when(~full, F.col("weight"))), F.lit(0.0)),
            F.count(F.when(full, 1)),
        ).first()
        if now == capped or not open_weight:
            break
        level, capped = (budget - spent) / open_weight, now
    target = F.least(F.col("weight") * level, limit) if open_weight else limit
    return sources.withColumn("target", target.cast("double"))


def _cell(level: int) -> Column:
    return F.shiftrightunsigned("position", 64 - CELL_BITS * level)


def thresholds(docs: DataFrame, targets: DataFrame) -> DataFrame:
    """Find each source's threshold: ``targets`` with the boundary cell and how much of it fits.

    ``docs`` has ``source``, ``size`` and ``position`` (a 64-bit hash of the document); it is scanned once
    per level, so pass a narrow stored table.  ``targets`` has one row per source.
    """
    size = F.greatest(F.col("source_size"), F.lit(1))
    bounds = stored(
        targets.withColumn("copies", F.floor(F.col("target") / size))
        .withColumn("left", F.col("target") - F.col("copies") * F.col("source_size"))
        .withColumn("cell", F.lit(0).cast("long")).withColumn("part", F.lit(0.0)), "mix-bounds")
    in_order = Window.partitionBy("source").orderBy("cell")
    for level in range(1, LEVELS + 1):
        parent = bounds.select(F.col("source").alias("_source"), F.col("cell").alias("_parent"), "left")
        cells = (
            docs.join(parent, F.col("source").eqNullSafe(F.col("_source")) & (_cell(level - 1) == F.col("_parent"))
                      if level > 1 else F.col("source").eqNullSafe(F.col("_source")))
            .groupBy("source", _cell(level).alias("cell"))
            .agg(F.sum("size").alias("words"), F.first("left").alias("left"))
            .withColumn("before", F.sum("words").over(in_order) - F.col("words"))
        )
        # The boundary is the last cell that starts within the budget.
        edge = (
            cells.where(F.col("before") <= F.col("left")).groupBy("source")
            .agg(F.max_by(F.struct("cell", "words", (F.col("left") - F.col("before")).alias("left")), "cell").alias("e"))
            .select(F.col("source").alias("_source"), "e.*")
        )
        bounds = stored(
            bounds.drop("cell", "left", "part").join(edge, F.col("source").eqNullSafe(F.col("_source")))
            .withColumn("part", F.least(F.lit(1.0), F.col("left") / F.greatest("words", F.lit(1))))
            .drop("_source", "words"), "mix-bounds")
    return bounds


def take(docs: DataFrame, bounds: DataFrame) -> DataFrame:
    """Add ``source_size``, ``target`` and ``taken``, the words the mix takes from each document.

    A target above the source's size takes every document once (or more often) and those below the threshold
    once again.  Equal positions (repeated rows) share the boundary evenly.
    """
    last = _cell(LEVELS)
    again = (F.when(last < F.col("cell"), F.col("size")).when(last > F.col("cell"), 0)
             .otherwise(F.floor(F.col("size") * F.col("part"))))
    return (
        docs.join(bounds.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("taken", (F.col("copies") * F.col("size") + again).cast("long"))
        .drop("_source", "copies", "cell", "part", "left", "position")
    )


def _sized(docs: DataFrame) -> DataFrame:
    return docs.withColumns({"size": word_count("text"), "position": F.xxhash64("doc_id", "text")})


def mix_thresholds(sized: DataFrame, weights: tuple[float, ...], budget_share: float, cap: float) -> DataFrame:
    """Thresholds of a mix whose sources, in code-point order and null last, weigh ``weights`` in turn."""
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = with_global_offsets(sources.withColumn("_null", F.col("source").isNull()).withColumn("_one", F.lit(1)),
                                 ["_null", "source"], "_one", "rank").drop("_null", "_one")
    turn = F.element_at(F.array(*map(F.lit, weights)), (F.col("rank") % len(weights) + 1).cast("int"))
    sources = stored(ranked.withColumn("weight", turn.cast("double")).drop("rank"), "mix-sources")
    return thresholds(sized, capped_targets(sources, budget_share, cap).drop("weight"))


def mix_documents(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), budget_share: float = 1.5,
                  cap: float = 2.0) -> DataFrame:
    """``doc_id, size, source_size, target, taken`` of every document under repeating source weights.

    Together the sources get ``budget_share`` x all words, none more than ``cap`` x its own.  Empty and null
    texts have size 0 and take 0.  Repeated rows count each time.  An empty table gives an empty result.
    """
    sized = stored(_sized(docs).select("doc_id", "source", "size", "position"), "mix-sizes")
    return take(sized, mix_thresholds(sized, weights, budget_share, cap)).select(
        "doc_id", "size", "source_size", "target", "taken")


def select_mix(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), budget_share: float = 1.5,
               cap: float = 2.0) -> DataFrame:
    """The documents of the mix, with ``taken``: the words to use of each, repeats counted.

    Columns of ``docs`` stay, but for ones named ``taken``, ``size`` or like the thresholds.
    """
    kept = [c for c in docs.columns if c not in ("taken", "size", "position", "source_size", "target", "copies", "cell", "part", "left")]
    sized = stored(_sized(docs).select("source", "size", "position"), "mix-sizes")
    bounds = mix_thresholds(sized, weights, budget_share, cap)
    return take(_sized(docs.select(*kept)), bounds).where("taken > 0").select(*kept, "taken")


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a weighted mix of all sources takes from each document."""
    return mix_documents(read_table(spark, tables_dir, "documents"))
