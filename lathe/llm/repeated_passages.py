"""Removal of long repeated passages by a distributed merge sort of suffixes.

A byte is removed when it lies in a string of ``LEAST`` bytes that also starts elsewhere in the corpus.  Sorting the
suffixes at every byte would move the corpus hundreds of times over, so suffixes are taken at chosen places only: in
every window of ``LEAST`` bytes the place whose next ``GRAM`` bytes hash lowest.  Equal windows choose equal places, so
each window belongs to one suffix, and a suffix speaks for a stretch of windows.

1. Suffixes whose first ``GRAM`` bytes occur once are dropped, and stretches that occur again as a whole are settled, by
   counts that combine before the shuffle.  One of each kind goes on, so copies are not compared with one another.
2. Tasks sort the suffixes that remain and write them as front-coded runs: each suffix stores how many bytes it shares
   with the one before, and the rest.
3. Runs meet by their first bytes and are merged by a loser tree that carries common-prefix lengths, so bytes known to be
   equal are never compared again.  Suffixes with a common beginning come out together, and their windows are matched.

A beginning that occurs in very many places would bring too many suffixes to one task.  Stretches of such suffixes are
divided step by step and matched by hash counts instead, which spread over all tasks; the result is the same.
"""

from __future__ import annotations

import hashlib
import struct
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lathe.llm.arrow_text import Prefix, map_batches, text_chunks
from lathe.llm.storage import stored
from lathe.sources.tables import read_table

LEAST = 200
GRAM = 64
#: Suffixes with a common beginning that one task matches; beyond, they are counted by hash.
MOST_TOGETHER = 2_000
#: Suffixes that one task merges, about.
MERGED_TOGETHER = 50_000
#: Hashes and document keys up to this many (8 bytes each) are sent to every task; more are joined by shuffling.
BROADCAST_IDS = 4_000_000

Span = tuple[int, int]
_ENTRY = "<HHHqq"  # shared bytes, further bytes, bytes before, document, place


def _lowest(keys: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbours."""
    have = 1
    while 2 * have <= width:
        keys = np.minimum(keys[:-have], keys[have:])
        have *= 2
    return np.minimum(keys[:len(keys) - width + have], keys[width - have:])


def stretches(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Stretches of windows that share their chosen place.

    Returns each one's text, first window, last window, place (all as positions in ``data``), the hash of the ``GRAM``
    bytes at the place, and the hash of all bytes that its windows cover.  A stretch that may repeat windows of its own
    comes twice, with different hashes of all bytes, so that it never counts as single or as settled.
    """
    size = len(data)
    if size < LEAST:
        return (np.zeros(0, np.int64),) * 4 + (np.zeros(0, np.uint64),) * 2
    prefix = Prefix(data.astype(np.uint64) + np.uint64(1))
    keys = prefix.every(GRAM)
    keys &= ~np.uint64(255)
    keys |= np.arange(len(keys), dtype=np.uint64) & np.uint64(255)
    low = _lowest(keys, LEAST - GRAM + 1)
    # The same bytes may occur twice in a window; then the order of places, not the bytes, has chosen.
    tied = (low ^ _lowest(keys ^ np.uint64(255), LEAST - GRAM + 1)) != np.uint64(255)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:len(low)]
    inside = np.arange(len(low)) + LEAST <= offsets[text + 1]
    new = inside.copy()
    new[1:] &= (low[1:] != low[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(new)
    stop = np.append(first[1:], len(low)) - 1
    last = np.minimum(stop, offsets[text[first] + 1] - LEAST)
    place = last + ((low[first] - last.astype(np.uint64)) & np.uint64(255)).astype(np.int64)
    gram, whole = low[first] >> np.uint64(8), prefix.ranges(first, last + LEAST)
    again = np.flatnonzero(np.logical_or.reduceat(tied, first)) if len(first) else first
    rows = np.concatenate([np.arange(len(first)), again])
    whole = np.concatenate([whole, ~whole[again]])
    return text[first][rows], first[rows], last[rows], place[rows], gram[rows], whole


def _pack(first: np.ndarray, last: np.ndarray, place: np.ndarray) -> np.ndarray:
    return first << 16 | (last - first) << 8 | (place - first)


def _unpack(at: int) -> tuple[int, int, int]:
    return at >> 16, (at >> 16) + (at >> 8 & 255), (at >> 16) + (at & 255)


def _places(docs: DataFrame) -> DataFrame:
    def find(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        keys = np.asarray(batch.column("document"))
        for row, data, offsets in text_chunks(batch.column("text")):
            text, first, last, place, gram, whole = stretches(data, offsets)
            begin = offsets[text]
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys[row + text]), pa.array(_pack(first - begin, last - begin, place - begin)),
                 pa.array(gram.view(np.int64)), pa.array(whole.view(np.int64))], ["document", "at", "gram", "whole"])

    return map_batches(docs.select("document", "text"), find, "document long, at long, gram long, whole long")


def common_prefix(a: bytes, b: bytes, known: int) -> int:
    """Length of the common prefix of two strings that share ``known`` bytes."""
    n = min(len(a), len(b)) - known
    differ = int.from_bytes(a[known:known + n]) ^ int.from_bytes(b[known:known + n])
    return known + n - (differ.bit_length() + 7) // 8


def write_run(suffixes: list[tuple[bytes, bytes, int, int]]) -> bytes:
    """Sort ``(suffix, bytes before it, document, place)`` and front-code them."""
    out, last = [], b""
    for suffix, before, document, at in sorted(suffixes):
        shared = common_prefix(last, suffix, 0)
        out += struct.pack(_ENTRY, shared, len(suffix) - shared, len(before), document, at), suffix[shared:], before
        last = suffix
    return b"".join(out)


def read_run(run: bytes) -> Iterator[tuple[int, bytes, bytes, int, int]]:
    """``(bytes shared with the entry before, suffix, bytes before it, document, place)`` in order."""
    at, last, head = 0, b"", struct.calcsize(_ENTRY)
    while at < len(run):
        shared, more, before, document, place = struct.unpack_from(_ENTRY, run, at)
        at += head
        last = last[:shared] + run[at:at + more]
        yield shared, last, run[at + more:at + more + before], document, place
        at += more + before


def merge_runs(runs: list[bytes]) -> Iterator[tuple[int, bytes, bytes, int, int]]:
    """Merge sorted runs; the first field becomes the length shared with the entry before in the merged order.

    Every loser in the tree keeps the length that it shares with the entry that beat it.  Of two entries, the one that
    shares more with the last winner is smaller; only on equal lengths are bytes compared, from there on.
    """
    sources = [read_run(run) for run in runs]
    size = 1 << max(0, len(runs) - 1).bit_length()
    heads = [next(s, None) for s in sources] + [None] * (size - len(runs))

    def play(one: tuple | None, two: tuple | None) -> tuple:
        """Winner and loser of two ``(shared, entry, source)``; the loser's length is set against the winner."""
        if one is None or two is None:
            return (two, one) if one is None else (one, two)
        if one[0] != two[0]:
            return (one, two) if one[0] > two[0] else (two, one)
        a, b = one[1][1], two[1][1]
        shared = common_prefix(a, b, one[0])
        if a[shared:shared + 1] <= b[shared:shared + 1]:
            return one, (shared, *two[1:])
        return two, (shared, *one[1:])

    losers: list[tuple | None] = [None] * size
    level = [(0, head, k) if head else None for k, head in enumerate(heads)]
    width = size
    while width > 1:
        width //= 2
        pairs = [play(level[2 * k], level[2 * k + 1]) for k in range(width)]
        level = [winner for winner, _ in pairs]
        losers[width:2 * width] = [loser for _, loser in pairs]
    winner = level[0]
    while winner is not None:
        shared, entry, k = winner
        yield (shared, *entry[1:])
        head = next(sources[k], None)
        winner = (head[0], head, k) if head else None
        node = (k + size) // 2
        while node:
            winner, losers[node] = play(winner, losers[node])
            node //= 2


def _repeats_together(group: list[tuple[bytes, bytes, int, int]]) -> Iterator[tuple[int, int, int]]:
    """``(document, start, end)`` of repeated windows among suffixes with a common beginning."""
    same: dict[tuple[bytes, bytes], list[tuple[int, int]]] = defaultdict(list)
    for suffix, before, document, at in group:
        same[before, suffix].append((document, at))
    windows: Counter = Counter()
    for (before, suffix), owners in same.items():
        text = before + suffix
        for k in range(len(text) - LEAST + 1):
            windows[hash(text[k:k + LEAST])] += len(owners)
    for (before, suffix), owners in same.items():
        text = before + suffix
        n = len(text) - LEAST + 1
        found = range(n) if len(owners) > 1 else [k for k in range(n) if windows[hash(text[k:k + LEAST])] > 1]
        for start, end in join_spans((k, k + LEAST) for k in found):
            for document, at in owners:
                yield document, (at >> 16) + start, (at >> 16) + end


def _merged_repeats(open_places: DataFrame, tasks: int) -> DataFrame:
    """Repeated windows of the suffixes in ``open_places`` (``text, document, open``), as ``document, start, end``."""

    def write(batch: pa.RecordBatch) -> pa.RecordBatch:
        parts = defaultdict(list)
        for text, document, places in zip(batch.column("text"), batch.column("document").to_pylist(),
                                          batch.column("open").to_pylist(), strict=True):
            text = text.as_buffer().to_pybytes()
            for place in places:
                if place["n"] <= MOST_TOGETHER:
                    first, last, at = _unpack(place["at"])
                    parts[place["gram"] % tasks].append((text[at:last + LEAST], text[first:at], document, place["at"]))
        return pa.RecordBatch.from_arrays([pa.array(parts, pa.int64()), pa.array(map(write_run, parts.values()), pa.binary())],
                                          ["part", "run"])

    def merge(table: pa.Table) -> pa.Table:
        found, group = [], []
        for shared, *entry in merge_runs(table.column("run").to_pylist()):
            if shared < GRAM and group:
                found += _repeats_together(group)
                group = []
            group.append(entry)
        found += _repeats_together(group)
        return pa.table([pa.array([r[k] for r in found], pa.int64()) for k in range(3)], ["document", "start", "end"])

    runs = map_batches(open_places.select("text", "document", "open"), write, "part long, run binary")
    return runs.groupBy("part").applyInArrow(merge, "document long, start long, end long")


def _by_first_place(text: bytes, first: int, last: int, place: int) -> Iterator[tuple[int, int, int]]:
    """Split a stretch so that each part's place is the first in its windows where the bytes at ``place`` stand.

    Which of several equal places was chosen depends on the text around; the first one doesn't.
    """
    gram = text[place:place + GRAM]
    while first <= last:
        at = text.find(gram, first)
        yield first, min(at, last), at
        first = at + 1


def _divided(texts: DataFrame, width: int) -> DataFrame:
    """Cut stretches (``document, text, parts``: first and last window, place) into pieces of ``width`` windows.

    Cuts stand at fixed distances from the place, so equal windows fall into equal pieces.  ``core`` hashes the bytes
    that all windows of such a piece share, ``whole`` all bytes of this one.
    """
    def divide(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = []
        for text, document, parts in zip(batch.column("text"), batch.column("document").to_pylist(),
                                         batch.column("parts").to_pylist(), strict=True):
            text = text.as_buffer().to_pybytes()
            for begin, last, place in (x for part in parts for x in _by_first_place(text, **part)):
                while last >= begin:
                    far = ((place - last) // width + 1) * width - 1  # distance of the piece's first window
                    first = max(begin, place - far)
                    core = text[place - far + width - 1:place - far + LEAST]
                    whole = text[first:last + LEAST]
                    kind = xxhash.xxh3_64_intdigest(whole) - (1 << 63)
                    row = document, first, last, place, xxhash.xxh3_64_intdigest(core) - (1 << 63)
                    rows.append((*row, kind))
                    last = first - 1
        return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], pa.int64()) for k in range(6)],
                                          ["document", "first", "last", "place", "core", "whole"])

    return map_batches(texts.select("document", "text", "parts"), divide,
                       "document long, first long, last long, place long, core long, whole long")


def _common_repeats(open_places: DataFrame) -> DataFrame:
    """The same for suffixes whose beginning is too common to meet in one task.

    Pieces that occur more than once are repeated throughout.  Of pieces that differ but share bytes, one of each kind is
    divided further, down to single windows.  Every step only counts by hash, so no task sees a whole group.
    """
    def is_common(place: Column) -> Column:
        return place["n"] > MOST_TOGETHER

    def windows(place: Column) -> Column:
        first = F.shiftright(place["at"], 16)
        return F.struct(first.alias("first"), (first + F.shiftright(place["at"], 8).bitwiseAND(255)).alias("last"),
                        (first + place["at"].bitwiseAND(255)).alias("place"))

    found = None
    texts = open_places.where(F.exists("open", is_common)).select(
        "document", "text", F.transform(F.filter("open", is_common), windows).alias("parts"))
    for width in (LEAST - GRAM + 1, 28, 6, 1):
        rows = stored(_divided(texts, width), "pieces")
        kinds = rows.groupBy("core", "whole").agg(F.count("*").alias("n"), F.min(F.struct("document", "first", "last", "place")).alias("one"))
        repeated = rows.join(kinds.where("n > 1").select("core", "whole"), ["core", "whole"]).select(
            "document", F.col("first").alias("start"), (F.col("last") + LEAST).alias("end"))
        found = repeated if found is None else found.unionByName(repeated)
        mixed = kinds.groupBy("core").agg(F.count("*").alias("kinds")).where("kinds > 1").select("core")
        further = stored(kinds.join(mixed, "core").select("one.*").groupBy("document")
                         .agg(F.collect_set(F.struct("first", "last", "place")).alias("parts")), "pieces")
        if further.isEmpty():
            break
        texts = open_places.select("document", "text").join(further, "document").dropDuplicates(["document"])
    return found


def join_spans(spans) -> list[Span]:
    """Sorted spans with touching and overlapping ones joined."""
    out: list[Span] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = out[-1][0], max(end, out[-1][1])
        else:
            out.append((start, end))
    return out


def _bounded(ids: DataFrame) -> DataFrame:
    """``ids`` (one long), sent to every task if they are few enough."""
    return F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids


def with_repeats(docs: DataFrame, finish: Callable[[bytes, list[Span]], tuple], names: list[str], kinds: list[pa.DataType],
                 schema: str) -> DataFrame:
    """``docs`` without ``text``, with the columns that ``finish(text as UTF-8, repeated spans)`` gives.

    A null text is empty.  Repeated rows repeat each other.  Texts without open questions are finished in the
    first pass; only the others are kept for the second.
    """
    kept = [f for f in docs.schema.fields if f.name not in ("text", *names)]
    columns = [f.name for f in kept]
    kept_schema = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in kept)
    docs = docs.select(*columns, F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    docs = docs.withColumn("document", F.xxhash64(*(["doc_id"] if "doc_id" in columns else []), "text"))
    # Most beginnings occur once.  They are found by their hashes alone, before any place is sent.
    again = stored(_places(docs).groupBy("gram").agg(F.count("*").alias("n")).where("n > 1").select("gram"), "beginnings")
    places = stored(_places(docs).join(_bounded(again), "gram", "left_semi"), "places")
    # Equal stretches repeat throughout; one of each kind stands for all where kinds with the same beginning are compared.
    alike = places.groupBy("gram", "whole").agg(F.count("*").alias("copies"), F.min(F.struct("document", "at")).alias("one"))
    grams = alike.groupBy("gram").agg(F.count("*").alias("n"), F.max("copies").alias("most")).where("n > 1 or most > 1")
    alike = alike.join(grams, "gram").select("gram", "whole", "n", (F.col("copies") > 1).alias("same"), "one")
    compared = (F.col("n") > 1) & (F.struct("document", "at") == F.col("one"))
    marks = (places.join(alike, ["gram", "whole"]).withColumn("compared", compared).where("same or compared")
             .groupBy("document").agg(F.collect_set(F.struct("at", "gram", "n", "same", "compared")).alias("places")))

    def finished(batch: pa.RecordBatch, rows: list[int], spans: list[list[Span]]) -> list[pa.Array]:
        values: list[tuple | None] = [None] * batch.num_rows
        for row, found in zip(rows, spans, strict=True):
            values[row] = finish(batch.column("text")[row].as_buffer().to_pybytes(), join_spans(found))
        return [pa.array([v and v[k] for v in values], kind) for k, kind in enumerate(kinds)]

    place_kind = pa.list_(pa.struct([("at", pa.int64()), ("gram", pa.int64()), ("n", pa.int64())]))
    span_kind = pa.list_(pa.int64())

    def settle(batch: pa.RecordBatch) -> pa.RecordBatch:
        spans, unclear, done = [], [], []
        for row, found in enumerate(batch.column("places").to_pylist()):
            found = found or []
            own = join_spans((a, b + LEAST) for a, b, _ in (_unpack(p["at"]) for p in found if p["same"]))
            rest = [{k: p[k] for k in ("at", "gram", "n")} for p in found if p["compared"]]
            spans.append(own)
            unclear.append(rest or None)
            if not rest:
                done.append(row)
        texts = pa.array([batch.column("text")[row].as_py() if rest else None for row, rest in enumerate(unclear)], pa.binary())
        return pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in columns), batch.column("document"), *finished(batch, done, [spans[k] for k in done]), texts,
             pa.array([[x for s in own for x in s] for own in spans], span_kind), pa.array(unclear, place_kind)],
            [*columns, "document", *names, "text", "spans", "open"])

    marks = stored(marks, "marks")
    marked = _bounded(marks.select("document"))
    # Texts that repeat nothing are finished where they are read; only the others are sent to their places.
    settled = "array<struct<at: long, gram: long, n: long, same: boolean, compared: boolean>>"
    alone = docs.join(marked, "document", "left_anti").withColumn("places", F.lit(None).cast(settled))
    others = docs.join(marked, "document", "left_semi").join(marks, "document").withColumn("places", F.col("places").cast(settled))
    first = stored(map_batches(
        alone.unionByName(others).select(*columns, "document", "text", "places"), settle,
        f"{kept_schema}document long, {schema}, text binary, spans array<long>, open array<struct<at: long, gram: long, n: long>>"),
        "repeats")
    unclear = first.where("open is not null")
    n = unclear.agg(F.sum(F.size("open"))).first()[0] or 0
    found = _merged_repeats(unclear, max(1, -(-n // MERGED_TOGETHER))).unionByName(_common_repeats(unclear))
    more = found.groupBy("document").agg(F.collect_set(F.struct("start", "end")).alias("more"))

    def complete(batch: pa.RecordBatch) -> pa.RecordBatch:
        spans = [[*zip(own[::2], own[1::2], strict=True), *((s["start"], s["end"]) for s in more or [])]
                 for own, more in zip(batch.column("spans").to_pylist(), batch.column("more").to_pylist(), strict=True)]
        return pa.RecordBatch.from_arrays([*(batch.column(c) for c in columns), *finished(batch, list(range(len(spans))), spans)],
                                          [*columns, *names])

    second = map_batches(unclear.join(more, "document", "left").select(*columns, "text", "spans", "more"), complete,
                         kept_schema + schema)
    return first.where("open is null").select(*columns, *names).unionByName(second)


def _without(text: bytes, spans: list[Span]) -> bytes:
    edges = [0, *(x for span in spans for x in span), len(text)]
    return b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))


def cut_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with every repeated passage cut from ``text`` (and ``n_removed``, the bytes cut).

    A character that is cut in part goes entirely.  Null texts become empty.
    """
    def finish(text: bytes, spans: list[Span]) -> tuple:
        return _without(text, spans).decode("utf-8", "ignore"), sum(b - a for a, b in spans)

    cut = with_repeats(docs.withColumn("_text", F.lit(None).cast("string")), finish, ["_text", "n_removed"],
                       [pa.string(), pa.int64()], "_text string, n_removed long")
    return cut.withColumnRenamed("_text", "text")


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes of every document that lie in passages repeated anywhere, and a digest of what remains."""
    def finish(text: bytes, spans: list[Span]) -> tuple:
        return (len(text), sum(b - a for a, b in spans), len(spans), hashlib.sha256(_without(text, spans)).hexdigest())

    return with_repeats(read_table(spark, tables_dir, "documents").select("doc_id", "text"), finish,
                        ["n_bytes", "n_removed", "n_spans", "kept_sha256"], [pa.int64()] * 3 + [pa.string()],
                        "n_bytes long, n_removed long, n_spans long, kept_sha256 string")
