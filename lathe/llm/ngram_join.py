"""Jaccard join of five-word shingle sets with a prefix tree.

Every text is a set of shingles in one global order by frequency.  Two sets can only be alike enough if each of them holds
few shingles that no other text has, and if they share one of their rarest other shingles.  Both tests are exact and leave
few texts, in clusters.  The sets of a cluster are stored in a prefix tree, common shingles first, and compared with all
sets of the cluster in one traversal: the overlap counted on a branch serves every set below it, and a branch is left as
soon as what remains of its sets is too short to reach the overlap needed.

A cluster may hold a large part of all texts.  It is dealt into blocks of bounded size; sets that are linked within a
block need no further comparison with each other, and only sets outside the cluster's largest component meet every block.
"""

from __future__ import annotations

from collections.abc import Iterator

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
#: A block of a cluster holds about this many sets and shingles.
BLOCK_SETS, BLOCK_SHINGLES = 512, 2_000_000
#: Text hashes up to this many (8 bytes each) are sent to every task; more are joined by shuffling.
BROADCAST_IDS = 2_000_000
#: Share of all shingle hashes that the first test counts; with a third, texts that share less than 40 % drop out.
COUNTED = np.uint64((1 << 64) // 3)


def _sets(column: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """Row and sorted distinct shingle hashes of every text that has words."""
    for row, data, offsets in text_chunks(column):
        shingles, begin = shingle_hashes(*word_hashes(data, offsets), SHINGLE_WORDS)
        for k in np.flatnonzero(np.diff(begin)):
            yield row + int(k), np.unique(shingles[begin[k]:begin[k + 1]])


def _node(shingles: np.ndarray) -> int:
    """Identity of a set: a 64-bit hash of it."""
    return int(np.uint64(xxhash.xxh3_64_intdigest(shingles.tobytes())).view(np.int64))


def _needed(n: Column, percent: int) -> Column:
    """Shingles that a set of ``n`` must share with any set alike enough."""
    return F.ceil(n * percent / F.lit(100))


def sized_sets(docs: DataFrame) -> DataFrame:
    """``doc_id, text_hash, node, n_shingles`` of every document; ``node`` names its set, null without words."""

    def measure(batch: pa.RecordBatch) -> pa.RecordBatch:
        nodes, sizes = [None] * batch.num_rows, np.zeros(batch.num_rows, np.int64)
        for row, shingles in _sets(batch.column("text")):
            nodes[row], sizes[row] = _node(shingles), len(shingles)
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_hash"), pa.array(nodes, pa.int64()),
                                           pa.array(sizes)], ["doc_id", "text_hash", "node", "n_shingles"])

    return map_batches(docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash")), measure,
                       "doc_id long, text_hash long, node long, n_shingles long")


def _own_shingles(docs: DataFrame) -> DataFrame:
    """``node, own``: how many of the counted shingles no other set has."""

    def spread(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = {_node(s): s[:np.searchsorted(s, COUNTED)] for _, s in _sets(batch.column("text"))}
        nodes = np.repeat(np.fromiter(found, np.int64, len(found)), [len(s) for s in found.values()])
        shingles = np.concatenate([*found.values(), np.zeros(0, np.uint64)])
        return pa.RecordBatch.from_arrays([pa.array(shingles.view(np.int64)), pa.array(nodes)], ["shingle", "node"])

    rows = map_batches(docs.select("text"), spread, "shingle long, node long")
    return (rows.groupBy("shingle").agg(F.min("node").alias("node"), F.max("node").alias("last")).where("node = last")
            .groupBy("node").agg(F.count("*").alias("own")))


def _ordered_sets(docs: DataFrame, wanted: DataFrame, percent: int) -> DataFrame:
    """``node, n, codes`` of the sets in ``wanted`` (``node, text_hash, n``) that share enough shingles with others.

    ``codes`` holds the shared shingles only, rarest first: a code is the power of two of the frequency, then the hash.
    """

    def collect(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = {_node(s): s for _, s in _sets(batch.column("text"))}
        return pa.RecordBatch.from_arrays([pa.array(found, pa.int64()), pa.array([s.view(np.int64) for s in found.values()],
                                                                                pa.list_(pa.int64()))], ["node", "shingles"])

    hashes = wanted.select("text_hash")
    if wanted.count() <= BROADCAST_IDS:
        hashes = F.broadcast(hashes)
    texts = docs.select("text", F.xxhash64("text").alias("text_hash")).join(hashes, "text_hash", "left_semi")
    sets = map_batches(texts, collect, "node long, shingles array<long>").dropDuplicates(["node"])
    rows = stored(sets.select("node", F.explode("shingles").alias("shingle")), "shingles")
    often = rows.groupBy("shingle").agg(F.count("*").alias("df")).where("df > 1")
    code = F.shiftleft(F.floor(F.log2("df")).cast("long"), 58).bitwiseOR(F.shiftrightunsigned("shingle", 6))
    shared = rows.join(often, "shingle").groupBy("node").agg(F.array_sort(F.collect_list(code)).alias("codes"))
    return (shared.join(wanted.select("node", "n"), "node").where(F.size("codes") >= _needed(F.col("n"), percent))
            .select("node", "n", "codes"))


def _clusters(sets: DataFrame, percent: int) -> DataFrame:
    """``node, cluster`` of the sets that share one of their rarest shingles, directly or through others.

    A set may lack ``n - needed`` shingles of a set alike enough; those that nobody shares are among them.
    """
    rare = F.slice("codes", 1, (F.size("codes") - _needed(F.col("n"), percent) + 1).cast("int"))
    entries = stored(sets.select("node", F.explode(rare).alias("code")), "rare")
    hubs = entries.groupBy("code").agg(F.min("node").alias("hub"), F.max("node").alias("last")).where("hub != last")
    links = entries.join(hubs, "code").where("node != hub").select(F.col("node").alias("a"), F.col("hub").alias("b"))
    return components(links.distinct()).withColumnRenamed("label", "cluster")


def tree_links(sets: list[np.ndarray], n: np.ndarray, group: np.ndarray, stored_in: np.ndarray, asks: np.ndarray,
               percent: int) -> list[tuple[int, int]]:
    """Index pairs of sets that are alike enough, as few as join all groups that any such pair joins.

    ``sets`` are sorted codes, ``n`` full sizes, ``group`` what is known to be linked.  Sets of ``stored_in`` form the
    tree, sets of ``asks`` are compared with it.
    """
    group, found = group.copy(), []
    who = np.flatnonzero(asks)
    tokens = np.concatenate([sets[k] for k in who]) if len(who) else np.zeros(0, np.int64)
    holder = np.repeat(np.arange(len(who)), [len(sets[k]) for k in who])
    order = np.argsort(tokens, kind="stable")
    tokens, holder = tokens[order], holder[order]
    paths = sorted((sets[k][::-1].astype(">i8").tobytes(), k) for k in np.flatnonzero(stored_in))
    members = np.array([k for _, k in paths], np.int64)
    paths = [np.frombuffer(p, ">i8").astype(np.int64) for p, _ in paths]
    sizes, full = np.array([len(p) for p in paths]), n[members]
    common = np.zeros(len(paths), np.int64)  # with the path before
    for k in range(1, len(paths)):
        m = min(sizes[k - 1], sizes[k])
        differ = paths[k - 1][:m] != paths[k][:m]
        common[k] = differ.argmax() if differ.any() else m
    todo = [(0, len(paths), 0, np.zeros(len(who), np.int64))] if len(paths) and len(who) else []
    while todo:
        low, high, depth, overlap = todo.pop()
        end = common[low + 1:high].min() if high - low > 1 else sizes[low]
        run = paths[low][depth:end]
        first, last = np.searchsorted(tokens, run), np.searchsorted(tokens, run, side="right")
        if len(run):
            at = np.repeat(first - np.concatenate([[0], np.cumsum(last - first)[:-1]]), last - first) + np.arange((last - first).sum())
            overlap = overlap + np.bincount(holder[at], minlength=len(who))
        rest = sizes[low:high].max() - end
        if not ((100 + percent) * (overlap + rest) >= percent * (n[who] + full[low:high].min())).any():
            continue
        while low < high and sizes[low] == end:
            me = members[low]
            alike = who[100 * overlap >= percent * (n[who] + n[me] - overlap)]
            for g, k in zip(*np.unique(group[alike], return_index=True), strict=True):
                if g != group[me]:
                    found.append((int(me), int(alike[k])))
                    group[group == g] = group[me]
            low += 1
        cuts = [low, *(np.flatnonzero(common[low + 1:high] == end) + low + 1), high]
        todo += [(a, b, end, overlap) for a, b in zip(cuts[:-1], cuts[1:], strict=True) if a < b]
    return found


def _block_links(rows: DataFrame, keys: list[str], percent: int) -> DataFrame:
    """``a, b`` of the linked sets in each block of ``rows`` (``node, n, codes, label, is_stored, asks``)."""

    def link(block: pa.Table) -> pa.Table:
        block = block.combine_chunks()
        column = {c: block.column(c).to_numpy() for c in ("node", "n", "label", "is_stored", "asks")}
        codes = block.column("codes").combine_chunks()
        values, edges = codes.values.to_numpy(), codes.offsets.to_numpy()
        sets = [values[a:b] for a, b in zip(edges[:-1], edges[1:], strict=True)]
        found = tree_links(sets, column["n"], column["label"], column["is_stored"], column["asks"], percent)
        ends = column["node"][np.array(found, np.int64).reshape(-1, 2)]
        return pa.table({"a": ends[:, 0], "b": ends[:, 1]})

    return rows.groupBy(*keys).applyInArrow(link, "a long, b long")


def _merged(labels: DataFrame, links: DataFrame) -> DataFrame:
    """``labels`` (``node, label``) after joining the components that ``links`` connect."""
    of = lambda end: labels.select(F.col("node").alias(end), F.col("label").alias(f"label_{end}"))
    joined = components(links.join(of("a"), "a").join(of("b"), "b").select(F.col("label_a").alias("a"), F.col("label_b").alias("b")))
    to = joined.select(F.col("node").alias("label"), F.col("label").alias("to"))
    return stored(labels.join(to, "label", "left").select("node", F.coalesce("to", "label").alias("label")), "labels")


def _linked(sets: DataFrame, clusters: DataFrame, percent: int) -> DataFrame:
    """``node, label``: components of the sets alike enough."""
    blocks = F.greatest(F.ceil(F.count("*") / BLOCK_SETS), F.ceil(F.sum("length") / BLOCK_SHINGLES))
    placed = sets.select("node", F.size("codes").alias("length")).join(clusters, "node")
    placed = stored(placed.join(placed.groupBy("cluster").agg(blocks.alias("blocks")), "cluster").drop("length"), "clusters")
    labels = placed.select("node", F.col("node").alias("label"))
    yes = F.lit(True)
    divided = F.col("blocks") > 1

    def links_of(rows: DataFrame, *keys: str) -> DataFrame:
        # Where each set goes is settled on narrow rows; only then do its shingles move.
        return stored(_block_links(stored(rows, "dealt").join(sets, "node"), ["cluster", *keys], percent), "links")

    for salt in range(2):
        block = F.pmod(F.xxhash64("node", F.lit(salt)), "blocks").alias("block")
        rows = (placed.where(divided) if salt else placed).join(labels, "node")
        labels = _merged(labels, links_of(
            rows.select("cluster", block, "node", "label", yes.alias("is_stored"), yes.alias("asks")), "block"))
    # What is still apart in a divided cluster meets all of its blocks.
    rows = placed.where(divided).join(labels, "node")
    largest = (rows.groupBy("cluster", "label").agg(F.count("*").alias("size"))
               .groupBy("cluster").agg(F.max_by("label", F.struct("size", "label")).alias("largest")))
    rows = rows.join(largest, "cluster")
    outside = rows.where("label != largest")
    outer = outside.groupBy("cluster").agg(F.ceil(F.count("*") / BLOCK_SETS).alias("outer_blocks"))
    block, outer_block = F.pmod(F.xxhash64("node"), "blocks"), F.pmod(F.xxhash64("node"), "outer_blocks")
    columns = ["cluster", "node", "label"]
    inner = rows.join(outer, "cluster").select(*columns, yes.alias("is_stored"), (~yes).alias("asks"), block.alias("block"),
                                               F.explode(F.sequence(F.lit(0), F.col("outer_blocks") - 1)).alias("outer_block"))
    asking = outside.join(outer, "cluster").select(*columns, (~yes).alias("is_stored"), yes.alias("asks"),
                                                   F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"),
                                                   outer_block.alias("outer_block"))
    return _merged(labels, links_of(inner.unionByName(asking), "block", "outer_block"))


def ngram_join(docs: DataFrame, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of every document.

    Documents link when ``100 * intersection >= percent * union`` of their distinct five-word shingles (A-Z lower-cased,
    words split at white space; a shorter text is one shingle).  ``component_id`` is the smallest ``doc_id`` that links
    reach.  Null and empty texts have no shingles and link with nothing.  Repeated rows are equal texts; a null ``doc_id``
    names no component unless all of its ids are null.  Other columns are ignored; an empty table gives no rows.
    """
    sized = stored(sized_sets(docs), "sized_sets")
    nodes = sized.where("node is not null").groupBy("node").agg(F.min("text_hash").alias("text_hash"), F.min("n_shingles").alias("n"))
    possible = nodes.join(_own_shingles(docs), "node", "left").where(
        F.coalesce("own", F.lit(0)) <= F.col("n") - _needed(F.col("n"), percent))
    sets = stored(_ordered_sets(docs, stored(possible.select("node", "text_hash", "n"), "possible"), percent), "ordered_sets")
    labels = _linked(sets, _clusters(sets, percent), percent)
    grouped = sized.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    smallest = grouped.where("label is not null").groupBy("label").agg(F.min("doc_id").alias("component_id"))
    return grouped.join(smallest, "label", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def joined_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of all documents at a similarity of 0.8."""
    return ngram_join(read_table(spark, tables_dir, "documents"))
