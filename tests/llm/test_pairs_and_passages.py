"""Near copies, repeated passages, leaks and fingerprints against brute force on small made-up texts."""

from __future__ import annotations

import random
from collections import Counter

import pyarrow as pa
import pytest
import xxhash

from lathe.llm import decontamination, fingerprints, near_duplicates, repeated_passages

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, node string"


def _words(seed: int, n: int) -> list[str]:
    r = random.Random(seed)
    return ["".join(r.choices("abcdefgh", k=r.randint(2, 6))) for _ in range(n)]


def _texts() -> list[str | None]:
    base, passage = _words(1, 120), " ".join(_words(2, 60))
    texts = [" ".join(base)]
    for k in range(6):
        copy = base.copy()
        copy[20 * k] = "changed"
        texts.append(" ".join(copy))
    texts += [f"{' '.join(_words(10 + k, 30))} {passage} {' '.join(_words(20 + k, 30))}" for k in range(5)]
    return [*texts, texts[0], "", None, "one two", "One  two", "x" * 500, "same again " * 60, "añb " * 80, " \t "]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, t, "en", "s", None, "clash") for k, t in enumerate(_texts())]
    return spark.createDataFrame([*rows, rows[3], (None, "null id", None, None, None, None)], SCHEMA)


def _shingles(text: str | None) -> set:
    words = (text or "").lower().split()
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def test_groups_match_brute_force(docs):
    rows = [(r.doc_id, _shingles(r.text)) for r in docs.collect() if r.doc_id is not None]
    least = {k: k for k, _ in rows}
    for _ in rows:
        for a, x in rows:
            for b, y in rows:
                if x and y and 100 * len(x & y) >= 85 * len(x | y):
                    least[a] = least[b] = min(least[a], least[b])
    got = near_duplicates.near_duplicates(docs, 85).where("doc_id is not null").collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id, r.kept) for r in got) == sorted(
        (k, len(s), least[k], least[k] == k) for k, s in rows)


def test_one_document_of_each_group_stays(docs):
    kept = near_duplicates.without_near_duplicates(docs, 85)
    ids = [r.doc_id for r in kept.collect()]
    assert kept.columns == docs.columns
    assert 0 in ids and 12 not in ids and len(ids) == len(set(ids)) and None in ids


def test_near_copies_without_id_are_found(spark):
    rows = [(None if k else 7, t) for k, t in enumerate(_texts()[:3])] + [(None, " ".join(_words(5, 40)))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.text for r in near_duplicates.without_near_duplicates(docs, 85).collect()} == {rows[0][1], rows[3][1]}
    assert near_duplicates.without_near_duplicates(docs.where("doc_id is null"), 85).count() == 2


@pytest.mark.parametrize("together", [2_000, 2])
def test_repeats_match_brute_force(docs, monkeypatch, together):
    """With the low bound, common beginnings take the way that counts by hash."""
    monkeypatch.setattr(repeated_passages, "MOST_TOGETHER", together)
    size = repeated_passages.LEAST
    texts = [(r.text or "").encode() for r in docs.collect()]
    seen = Counter(t[k:k + size] for t in texts for k in range(len(t) - size + 1))
    want = []
    for t in texts:
        gone = {x for k in range(len(t) - size + 1) if seen[t[k:k + size]] > 1 for x in range(k, k + size)}
        want.append(bytes(b for k, b in enumerate(t) if k not in gone).decode("utf-8", "ignore"))
    cut = repeated_passages.cut_repeats(docs)
    assert sorted(r.text for r in cut.collect()) == sorted(want)
    assert {"node", "n_removed"} <= set(cut.columns)


def test_merged_runs_are_sorted_with_common_prefixes():
    r = random.Random(5)
    entries = [("".join(r.choices("ab", k=r.randint(1, 12))).encode(), b"x", k, k) for k in range(300)]
    runs = [repeated_passages.write_run(entries[k::7]) for k in range(7)]
    merged = list(repeated_passages.merge_runs(runs))
    assert [m[1] for m in merged] == sorted(e[0] for e in entries)
    last = b""
    for shared, suffix, *_ in merged:
        assert last[:shared] == suffix[:shared] and (shared == min(len(last), len(suffix)) or last[shared] != suffix[shared])
        last = suffix


def test_reordered_leak_is_found_and_clean_text_stays(spark, docs):
    item = _words(77, 40)
    moved = " ".join(_words(78, 50) + item[20:] + _words(79, 9) + item[:20])
    rows = docs.select("doc_id", "text").union(spark.createDataFrame([(100, moved), (101, " ".join(item[:12]))], "doc_id long, text string"))
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "")], "item_id long, text string")
    found = decontamination.find_leaks(rows, benchmark).collect()
    assert [(r.doc_id, r.item_id, r.coverage, r.n_tiles) for r in found] == [(100, 7, 1.0, 2)]
    assert decontamination.without_leaks(rows, benchmark).count() == rows.count() - 1
    assert decontamination.find_leaks(rows, benchmark.limit(0)).count() == 0


def test_short_items_are_found_inside_longer_texts(spark):
    rows = spark.createDataFrame([(1, "so Red  fox runs here today"), (2, "red and fox runs"), (3, "red fox runs"), (4, None)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, "red fox runs"), (8, "one two three four five six")], "item_id long, text string")
    assert sorted((r.doc_id, r.item_id, r.coverage) for r in decontamination.find_leaks(rows, benchmark).collect()) == [(1, 7, 1.0), (3, 7, 1.0)]


def _tiles(item: list[int], text: list[int], size: int) -> list[tuple[int, int, int]]:
    """Greedy tiling that tries every pair of places."""
    item, text, tiles = [*item], [*text], []
    while True:
        best = (0, 0, 0)
        for a in range(len(item)):
            for b in range(len(text)):
                n = 0
                while a + n < len(item) and b + n < len(text) and item[a + n] == text[b + n]:
                    n += 1
                best = max(best, (n, -a, -b))
        n, a, b = best[0], -best[1], -best[2]
        if n < size:
            return tiles
        tiles.append((a, b, n))
        item[a:a + n], text[b:b + n] = [-1] * n, [-2] * n


@pytest.mark.parametrize("seed", range(60))
def test_leaks_equal_tiling_by_brute_force(seed):
    r = random.Random(seed)
    items = [[r.randrange(2 + seed % 3) for _ in range(r.randint(1, 25))] for _ in range(4)]
    texts = [[r.randrange(2 + seed % 3) for _ in range(r.randint(0, 40))] for _ in range(4)]

    def said(rows):
        return [" ".join(f"w{x}" for x in row) for row in rows]

    want = []
    for row, text in enumerate(texts):
        for k, item in enumerate(items):
            tiles = _tiles(item, text, min(5, len(item)))
            covered = sum(t[2] for t in tiles) / len(item)
            if covered >= 0.5:
                want.append((row, k, covered, len(tiles), tiles[0][2]))
    assert sorted(decontamination._matcher(list(enumerate(said(items))), 0.5)(pa.array(said(texts)))) == want


def test_a_million_equal_words_are_tiled():
    match = decontamination._matcher([(1, "same " * 1_000)], 0.5)
    assert match(pa.array(["same " * 1_000_000])) == [(0, 1, 1.0, 1, 1_000)]


def _fingerprint(text: str, lexicon: set[int]) -> str:
    """The fingerprint in plain Python, with Spark's chained 64-bit hashes."""
    def chained(values, seed=42):
        for value in values:
            seed = xxhash.xxh64_intdigest(value, seed)
        return seed

    def signed(h):
        return h - (1 << 64) if h >> 63 else h

    def in_subset(term, draw, level):
        return chained([term.to_bytes(8, "little", signed=True), draw.to_bytes(4, "little")]) & ((1 << level) - 1)

    terms = {signed(chained([w.encode()])) for w in text.lower().split()}
    level = max(len(terms), 1).bit_length() - 1
    used = {t for t in terms if any(in_subset(t, draw, level) < 8 for draw in range(4))}
    used = sorted(used & lexicon or used)
    out = f"{level:02x}"
    for density in (level, level + 1):
        for draw in range(4):
            for cell in range(8):
                mine = [t.to_bytes(8, "little", signed=True) for t in used if in_subset(t, draw, density) == cell]
                out += f"{chained(mine) & 0xFFFF:04x}"
    return out


def test_fingerprints_equal_plain_python(docs):
    terms = fingerprints.lexicon(docs)
    keyed = docs.where("doc_id is not null").dropDuplicates(["doc_id"])
    got = {r.doc_id: r.fingerprint for r in fingerprints.fingerprints(keyed, ["doc_id"], terms).collect()}
    known = {r.term for r in terms.collect()}
    assert got == {r.doc_id: _fingerprint(r.text or "", known) for r in keyed.collect()}
    assert got[0] == got[12] and got[0] != got[7]
    pairs = docs.sparkSession.createDataFrame([(got[0], got[12]), (got[0], got[1]), (got[0], got[7]), (got[13], got[0])], "a string, b string")
    same, near, far, none = (r[0] for r in pairs.select(fingerprints.likeness("a", "b")).collect())
    assert same == 1 and 1 > near > 0.5 and far < 0.1 and none == 0


def test_empty_tables(docs):
    none = docs.limit(0)
    assert near_duplicates.near_duplicates(none).count() == 0
    assert repeated_passages.cut_repeats(none).count() == 0
    assert fingerprints.fingerprints(none, ["doc_id"], fingerprints.lexicon(none)).count() == 0
