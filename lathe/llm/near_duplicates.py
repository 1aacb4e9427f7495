"""Near-duplicate documents by MinHash with tensored banding.

Two texts are linked when their sets of five-word shingles overlap enough.  Candidates share a table key.  Instead of
computing minhashes for every table, two small collections of ``GROUPS`` groups are computed, and each pair of groups,
one from either, makes a table: 2 x 8 groups of 2 minhashes give 64 tables of 4.  Two sets of similarity 0.85 miss all
tables with a probability below 1 in 10,000.  Candidates are then compared on their full sets.

Texts with equal sets form one node.  Within a table key, nodes are compared with one leader, not with each other;
only nodes that are still in different components meet the next leader.  So a group of thousands of near copies costs a
few comparisons per copy.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lathe.llm.arrow_text import map_batches, shingle_hashes, text_chunks, word_hashes
from lathe.llm.components import components
from lathe.llm.storage import stored
from lathe.sources.tables import read_table

SHINGLE_WORDS = 5
GROUPS = 8
#: Rounds of leaders before the rest is searched by rare shingles.
LEADER_ROUNDS = 3
#: Text hashes up to this many (8 bytes each) are sent to every task; more are joined by shuffling.
BROADCAST_IDS = 2_000_000

_SEEDS = np.random.default_rng(20240607).integers(1, 1 << 63, (2 * 2 * GROUPS, 2), np.int64).view(np.uint64) | np.uint64(1)
_SIDES = [f"{side}{k}" for side in ("left_", "right_") for k in range(GROUPS)]


def _sets(column: pa.Array):
    """Per chunk: first row, shingle hashes, first shingle of each text, and each text's sorted distinct shingles."""
    for row, data, offsets in text_chunks(column):
        words, first = word_hashes(data, offsets)
        shingles, begin = shingle_hashes(words, first, SHINGLE_WORDS)
        yield row, shingles, begin, [np.unique(shingles[a:b]) for a, b in zip(begin[:-1], begin[1:], strict=True)]


def _node(shingles: np.ndarray) -> int | None:
    """Identity of a shingle set: a 64-bit hash of it (null for the empty set)."""
    return int(np.int64(np.uint64(xxhash.xxh3_64_intdigest(shingles.tobytes())).view(np.int64))) if len(shingles) else None


def signatures(docs: DataFrame) -> DataFrame:
    """``doc_id, text_hash, node, n_shingles`` and the two collections of group hashes of every text."""

    def sign(batch: pa.RecordBatch) -> pa.RecordBatch:
        nodes, sizes = [], []
        groups = np.zeros((2 * GROUPS, batch.num_rows), np.int64)
        for row, shingles, begin, sets in _sets(batch.column("text")):
            nodes += map(_node, sets)
            sizes += map(len, sets)
            full = np.flatnonzero(np.diff(begin))
            if len(full):
                for k in range(2 * GROUPS):
                    one, two = (np.minimum.reduceat((shingles ^ a) * b, begin[full]) for a, b in _SEEDS[2 * k:2 * k + 2])
                    groups[k, row + full] = (one * np.uint64(0x9E3779B97F4A7C15) + two).view(np.int64)
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("text_hash"), pa.array(nodes, pa.int64()), pa.array(sizes, pa.int64()), *map(pa.array, groups)],
            ["doc_id", "text_hash", "node", "n_shingles", *_SIDES])

    return map_batches(docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash")), sign,
                       "doc_id long, text_hash long, node long, n_shingles long, " + ", ".join(f"{c} long" for c in _SIDES))


def _shingle_sets(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``node, shingles`` (sorted 64-bit hashes) of the nodes in ``wanted`` (``node, text_hash``)."""
    hashes = wanted.select("text_hash").distinct()
    if wanted.count() <= BROADCAST_IDS:
        hashes = F.broadcast(hashes)

    def collect(batch: pa.RecordBatch) -> pa.RecordBatch:
        _, first = np.unique(batch.column("text_hash"), return_index=True)  # copies have the same set
        sets = [s for _, _, _, found in _sets(batch.column("text").take(pa.array(first))) for s in found]
        return pa.RecordBatch.from_arrays([pa.array(map(_node, sets), pa.int64()),
                                           pa.array([s.tobytes() for s in sets], pa.binary())], ["node", "shingles"])

    texts = docs.select("text", F.xxhash64("text").alias("text_hash"))
    found = map_batches(texts.join(hashes, "text_hash", "left_semi"), collect, "node long, shingles binary")
    return found.where("node is not null").dropDuplicates(["node"])


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose sets overlap in at least ``percent`` of their union."""

    def compare(batch: pa.RecordBatch) -> pa.RecordBatch:
        keep = []
        for one, two in zip(batch.column("one"), batch.column("two"), strict=True):
            x, y = np.frombuffer(one.as_buffer(), np.uint64), np.frombuffer(two.as_buffer(), np.uint64)
            both = len(np.intersect1d(x, y, assume_unique=True))
            keep.append(100 * both >= percent * (len(x) + len(y) - both))
        return batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return map_batches(
        pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("one")), "a")
        .join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("two")), "b")
        .select("a", "b", "one", "two"), compare, "a long, b long")


def _similar_size(percent: int) -> Column:
    return 100 * F.least("n", "lead_n") >= percent * F.greatest("n", "lead_n")


def _rare_pairs(sets: DataFrame, left: DataFrame, percent: int) -> DataFrame:
    """All pairs of ``left`` (``node, n, label``) in different components that can overlap enough.

    Such a pair shares one of each set's rarest shingles, as many as may be missing from the other, plus one.
    """
    def spread(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets = [np.frombuffer(s.as_buffer(), np.int64) for s in batch.column("shingles")]
        at = pa.array(np.repeat(np.arange(len(sets)), [len(s) for s in sets]))
        return pa.RecordBatch.from_arrays([*(batch.column(c).take(at) for c in ("node", "n", "label")),
                                           pa.array(np.concatenate(sets) if sets else [], pa.int64())],
                                          ["node", "n", "label", "shingle"])

    rows = map_batches(sets.join(left, "node").select("node", "n", "label", "shingles"), spread,
                       "node long, n long, label long, shingle long")
    counts = rows.groupBy("shingle").agg(F.count("*").alias("df")).where("df > 1")
    ranked = rows.join(counts, "shingle", "left").withColumn(
        "place", F.expr("row_number() over (partition by node order by coalesce(df, 1), shingle)"))
    rare = ranked.where((F.col("df") > 1) & (100 * (F.col("place") - 1) <= (100 - percent) * F.col("n")))
    other = rare.select("shingle", F.col("node").alias("b"), F.col("n").alias("lead_n"), F.col("label").alias("lead_label"),
                        F.col("place").alias("lead_place"))

    def enough_after(n: str, place: str) -> Column:
        # At the rarest shingle that two sets share, what follows must suffice for the whole overlap.
        return (100 + percent) * (F.col(n) - F.col(place) + 1) >= percent * (F.col("n") + F.col("lead_n"))

    return (rare.join(other, "shingle").where((F.col("node") < F.col("b")) & (F.col("label") != F.col("lead_label"))
                                              & _similar_size(percent) & enough_after("n", "place")
                                              & enough_after("lead_n", "lead_place"))
            .select(F.col("node").alias("a"), "b").distinct())


def _grouped(docs: DataFrame, percent: int) -> DataFrame:
    """``doc_id, text_hash, n_shingles, label`` of every document; texts without words have no label."""
    signed = stored(signatures(docs), "signatures")
    nodes = signed.where("node is not null").groupBy("node").agg(
        F.min("text_hash").alias("text_hash"), F.min("n_shingles").alias("n"), *(F.min(c).alias(c) for c in _SIDES))
    keys = F.array(*(F.xxhash64(F.lit(GROUPS * i + j), f"left_{i}", f"right_{j}") for i in range(GROUPS) for j in range(GROUPS)))
    tables = nodes.select("node", "n", F.explode(keys).alias("key"))
    shared = tables.groupBy("key").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low != high").select("key")
    members = stored(tables.join(shared, "key"), "members")
    degree = members.groupBy("node").agg(F.count("*").alias("degree"))
    wanted = stored(degree.join(nodes.select("node", "text_hash", "n"), "node"), "candidates")
    sets = stored(_shingle_sets(docs, wanted), "shingles")
    labels = wanted.select("node", F.col("node").alias("label"))
    # The node in most shared tables is likely the original of a group, so it leads.
    members = members.join(wanted.select("node", "degree"), "node")
    for turn in range(LEADER_ROUNDS + 1):
        if turn == LEADER_ROUNDS:
            left = members.select("node").distinct().join(wanted.select("node", "n"), "node").join(labels, "node")
            pairs = _rare_pairs(sets, left, percent)
        else:
            leaders = (members.groupBy("key").agg(F.max(F.struct("degree", "node", "n")).alias("lead"))
                       .select("key", F.col("lead.node").alias("lead"), F.col("lead.n").alias("lead_n")))
            members = members.join(leaders, "key").where("node != lead")
            pairs = members.where(_similar_size(percent)).select(F.col("node").alias("a"), F.col("lead").alias("b")).distinct()
            if turn:
                to = labels.select(F.col("node").alias("b"), F.col("label").alias("to"))
                pairs = pairs.join(labels.withColumnRenamed("node", "a"), "a").join(to, "b").where("label != to").select("a", "b")
        links = stored(_linked(pairs, sets, percent), "links")
        if not links.isEmpty():
            # Links join whole components, so only their labels form the next graph.
            merged = components(
                links.join(labels.withColumnRenamed("node", "a"), "a").withColumnRenamed("label", "x")
                .join(labels.withColumnRenamed("node", "b"), "b").select(F.col("x").alias("a"), F.col("label").alias("b")))
            labels = stored(labels.join(merged.select(F.col("node").alias("label"), F.col("label").alias("_to")), "label", "left")
                            .select("node", F.coalesce("_to", "label").alias("label")), "labels")
        if turn == LEADER_ROUNDS:
            break
        # A key is settled once its remaining nodes are in one component.
        labelled = members.select("key", "node", "n", "degree").join(labels, "node")
        open_keys = (labelled.groupBy("key").agg(F.min("label").alias("low"), F.max("label").alias("high"))
                     .where("low != high").select("key"))
        members = stored(labelled.drop("label").join(open_keys, "key"), "members")
        if members.isEmpty():
            break
    return signed.select("doc_id", "text_hash", "n_shingles", "node").join(labels, "node", "left").select(
        "doc_id", "text_hash", "n_shingles", F.coalesce("label", "node").alias("label"))


def near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` of every document.

    Texts are linked when ``100 * intersection >= percent * union`` of their distinct five-word shingles (words lower
    case A-Z, split at white space; a shorter text is one shingle).  ``component_id`` is the smallest ``doc_id`` that
    links reach, ``kept`` whether that is the document itself.  Null and empty texts link with nothing.  Repeated rows
    are equal texts; a null ``doc_id`` never names a component unless all its ids are null.
    """
    grouped = _grouped(docs, percent)
    smallest = grouped.where("label is not null").groupBy("label").agg(F.min("doc_id").alias("component_id"))
    return grouped.join(smallest, "label", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce(F.col("component_id") == F.col("doc_id"), F.col("component_id").isNull()).alias("kept"))


def without_near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group: the one with the smallest ``doc_id``, and of repeated rows one."""
    grouped = _grouped(docs, percent).withColumn("_no_id", F.col("doc_id").isNull())
    first = (grouped.where("label is not null").groupBy("label")
             .agg(F.min(F.struct("_no_id", "doc_id", "text_hash")).alias("first")).select("first.doc_id", "first.text_hash"))
    alone = grouped.where("label is null").select("doc_id", "text_hash")
    kept = first.union(alone).distinct().select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"))
    key = F.xxhash64("text")
    return (docs.withColumn("_text_hash", key)
            .join(kept, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_text_hash") == F.col("_hash")), "left_semi")
            .dropDuplicates(["doc_id", "_text_hash"]).drop("_text_hash"))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents at a similarity of 0.85."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), percent=85)
