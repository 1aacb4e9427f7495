"""Benchmark decontamination by greedy string tiling.

A document leaks a benchmark item when common passages cover most of the item, in whatever order they stand.
Documents and items first meet on shared runs of ``TILE_WORDS`` words (running hashes).  Each candidate pair is then
tiled: the longest common passage of words not yet covered is marked in both texts, again and again, until none of
``TILE_WORDS`` words is left.  The share of the item's words under tiles decides.  An item of fewer words is one tile.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lathe.llm.arrow_text import Prefix, map_batches, shingle_hashes, text_chunks, word_hashes
from lathe.llm.storage import stored
from lathe.sources.tables import read_table

TILE_WORDS = 5
LEAST_COVERAGE = 0.5
#: Words of benchmark text that a task holds at a time; a larger benchmark is taken in blocks.
BLOCK_WORDS = 2_000_000


def _room(starts: np.ndarray, size: int) -> np.ndarray:
    """Words from each start to the end of the last of the runs that follow it without a gap."""
    last = np.flatnonzero(np.diff(starts, append=starts[-1:] + 2) != 1)
    return starts[last[np.searchsorted(last, np.arange(len(starts)))]] - starts + size


def _first_common(item: Prefix, text: Prefix, in_item: np.ndarray, in_text: np.ndarray, length: int) -> tuple[int, int] | None:
    """The first of the starts ``in_item`` whose ``length`` words also begin at one of ``in_text``, and the first of those."""
    ours, theirs = item.ranges(in_item, in_item + length), text.ranges(in_text, in_text + length)
    known = np.append(np.sort(ours), np.uint64(0))
    place = np.searchsorted(known[:-1], theirs)
    shared = np.zeros(len(known), bool)
    shared[place[known[place] == theirs]] = True
    found = np.flatnonzero(shared[np.searchsorted(known[:-1], ours)])
    return (int(in_item[found[0]]), int(in_text[np.flatnonzero(theirs == ours[found[0]])[0]])) if len(found) else None


def _unmarked(starts: np.ndarray, room: np.ndarray, at: int, length: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts that still have ``size`` free words after ``length`` words from ``at`` are marked, and their room."""
    room = np.where(starts < at, np.minimum(room, at - starts), room)
    free = ((starts < at) | (starts >= at + length)) & (room >= size)
    return starts[free], room[free]


def tile(item: Prefix, text: Prefix, at_item: np.ndarray, at_text: np.ndarray, size: int = TILE_WORDS) -> list[tuple[int, int, int]]:
    """Tiles ``(item word, text word, length)``, longest first, earliest in the item and then the text on ties.

    ``item`` and ``text`` hash ranges of words; ``at_item`` and ``at_text`` are the ascending starts of the runs of
    ``size`` words that occur in the other.  The greatest common length is found by halving, since a common passage
    has common passages of every smaller length.  Memory follows the number of starts, not of pairs of them.
    """
    room_item, room_text = _room(at_item, size), _room(at_text, size)
    tiles: list[tuple[int, int, int]] = []
    while len(at_item) and len(at_text):
        low, high, found = size - 1, int(min(room_item.max(), room_text.max())), None
        while low < high:
            length = (low + high + 1) // 2
            at = _first_common(item, text, at_item[room_item >= length], at_text[room_text >= length], length)
            low, high, found = (length, high, at) if at else (low, length - 1, found)
        if not found:
            break
        tiles.append((*found, low))
        at_item, room_item = _unmarked(at_item, room_item, found[0], low, size)
        at_text, room_text = _unmarked(at_text, room_text, found[1], low, size)
    return tiles


def _ranges(start: np.ndarray, count: np.ndarray) -> np.ndarray:
    """All of ``start`` to ``start + count``, one range after the other."""
    return np.repeat(start - np.cumsum(count) + count, count) + np.arange(count.sum())


@dataclass
class _Seeds:
    """Every run of ``size`` words of some items, by hash, with its item and place."""

    size: int
    runs: np.ndarray
    owner: np.ndarray
    place: np.ndarray

    def shared(self, runs: np.ndarray, at: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Items that share ``runs`` (at the ascending places ``at`` of a text), with the shared places in both."""
        order = np.argsort(runs, kind="stable")
        distinct, first, count = np.unique(runs[order], return_index=True, return_counts=True)
        low = np.searchsorted(self.runs, distinct)
        n = np.searchsorted(self.runs, distinct, side="right") - low
        entry, run = _ranges(low, n), np.repeat(np.arange(len(distinct)), n)
        by_item = np.argsort(self.owner[entry], kind="stable")
        entry, run = entry[by_item], run[by_item]
        edges = np.flatnonzero(np.diff(self.owner[entry], prepend=-1, append=-1))
        for a, b in zip(edges, edges[1:], strict=False):
            own = np.unique(run[a:b])
            yield int(self.owner[entry[a]]), np.sort(self.place[entry[a:b]]), np.sort(at[order[_ranges(first[own], count[own])]])


def _matcher(items: list[tuple[int | None, str]], least: float) -> Callable[[pa.Array], list[tuple]]:
    """A function from texts to their leaks ``(row, item_id, coverage, tiles, longest tile)``."""
    ids = [item_id for item_id, _ in items]
    data, offsets = next(text_chunks(pa.array([text for _, text in items], pa.large_string()), 1 << 62))[1:]
    words, first = word_hashes(data, offsets)
    sizes = np.minimum(np.diff(first), TILE_WORDS)
    tables = []
    for size in np.unique(sizes[sizes > 0]):
        runs, begin = shingle_hashes(words, first, int(size))
        owner = np.repeat(np.arange(len(items)), np.diff(begin))
        mine = np.flatnonzero(sizes[owner] == size)
        mine = mine[np.argsort(runs[mine], kind="stable")]
        tables.append(_Seeds(int(size), runs[mine], owner[mine], mine - begin[owner[mine]]))

    def find(texts: pa.Array) -> list[tuple]:
        out = []
        for row, data, offsets in text_chunks(texts):
            own, start = word_hashes(data, offsets)
            for seeds in tables:
                runs, edge = shingle_hashes(own, start, seeds.size)
                place = np.searchsorted(seeds.runs, runs)
                hits = np.flatnonzero(seeds.runs[np.minimum(place, len(seeds.runs) - 1)] == runs)
                bounds = np.searchsorted(hits, edge)
                for doc in np.flatnonzero(np.diff(bounds)):
                    mine, text = hits[bounds[doc]:bounds[doc + 1]], None
                    for k, at_item, at_text in seeds.shared(runs[mine], mine - edge[doc]):
                        n = int(first[k + 1] - first[k])
                        # All shared runs together cover at least as much as the tiles can.
                        if np.minimum(np.diff(at_item), seeds.size).sum() + seeds.size < least * n:
                            continue
                        text = text or Prefix(own[start[doc]:start[doc + 1]])
                        tiles = tile(Prefix(words[first[k]:first[k + 1]]), text, at_item, at_text, seeds.size)
                        covered = sum(t[2] for t in tiles) / n
                        if covered >= least:
                            out.append((row + int(doc), ids[k], covered, len(tiles), tiles[0][2]))
        return out

    return find


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[int | None, str]]]:
    """The benchmark's distinct items in blocks of about ``BLOCK_WORDS`` words at most."""
    items = benchmark.where("text is not null").select("item_id", "text").distinct()
    blocks = -(-(items.agg(F.sum(F.length("text"))).first()[0] or 0) // (4 * BLOCK_WORDS))
    for k in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).orderBy("item_id", "text").collect()
        if rows:
            yield [tuple(row) for row in rows]


def find_leaks(docs: DataFrame, benchmark: DataFrame, least_coverage: float = LEAST_COVERAGE) -> DataFrame:
    """Pairs ``doc_id, item_id`` whose tiles cover at least ``least_coverage`` of the item's words.

    ``benchmark`` has ``item_id, text``; it is read in blocks of bounded size, each compared with all documents in one
    pass without a shuffle, whose leaks are written before the next block is read.  An item shorter than ``TILE_WORDS``
    words leaks into every document that holds all of it in one piece.  Null and empty texts never match; repeated documents are reported each.  An empty benchmark or document
    table gives no rows.
    """
    schema = "doc_id long, item_id long, coverage double, n_tiles int, longest_tile int"
    found = docs.sparkSession.createDataFrame([], schema)
    for items in _blocks(benchmark):
        match = _matcher(items, least_coverage)

        def pairs(batch: pa.RecordBatch, match=match) -> pa.RecordBatch:
            out = match(batch.column("text"))
            columns = [pa.array([r[k] for r in out], kind) for k, kind in
                       ((1, pa.int64()), (2, pa.float64()), (3, pa.int32()), (4, pa.int32()))]
            return pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array([r[0] for r in out], pa.int64())), *columns],
                                              ["doc_id", "item_id", "coverage", "n_tiles", "longest_tile"])

        found = found.unionByName(stored(map_batches(docs.select("doc_id", "text"), pairs, schema), "leaks"))
    return found


def without_leaks(docs: DataFrame, benchmark: DataFrame, least_coverage: float = LEAST_COVERAGE) -> DataFrame:
    """``docs`` without the documents that leak an item; the same rules as in ``find_leaks``."""
    for items in _blocks(benchmark):
        match = _matcher(items, least_coverage)

        def clean(batch: pa.RecordBatch, match=match) -> pa.RecordBatch:
            keep = np.ones(batch.num_rows, bool)
            keep[[r[0] for r in match(batch.column("text"))]] = False
            return batch.filter(pa.array(keep))

        docs = docs.mapInArrow(lambda batches, clean=clean: map(clean, batches), docs.schema)
    return docs


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold most of a benchmark item, with the item and how its passages cover it."""
    return find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
