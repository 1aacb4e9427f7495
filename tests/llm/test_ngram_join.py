"""The prefix-tree join against all pairs, on made-up texts."""

from __future__ import annotations

import random

import pytest

from lathe.llm import ngram_join


def _texts() -> list[str | None]:
    r = random.Random(11)
    word = lambda: "".join(r.choices("abcdefgh", k=r.randint(2, 6)))
    bases = [[word() for _ in range(n)] for n in (150, 90, 400)]
    line = " ".join(word() for _ in range(30))
    texts: list[str | None] = []
    for k in range(90):  # from near to distant copies
        copy = list(bases[k % 3])
        for _ in range(r.randint(0, 6)):
            copy[r.randrange(len(copy))] = word()
        texts.append(" ".join(copy))
    texts += [f"{line} {' '.join(word() for _ in range(n))}" for n in (3, 4, 5, 6, 7, 60)]
    return [*texts, texts[0].upper(), texts[0], "", None, " \n", "one two", "One  two", "same again " * 70, "añb " * 9, "añb " * 5000]


def _shingles(text: str | None) -> set:
    words = (text or "").lower().split()
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


@pytest.mark.parametrize(("block", "percent"), [(512, 80), (8, 80), (8, 95)])
def test_components_match_all_pairs(spark, monkeypatch, block, percent):
    """Small blocks divide the clusters, so that most links lie between blocks."""
    monkeypatch.setattr(ngram_join, "BLOCK_SETS", block)
    texts = _texts()
    sets = [_shingles(t) for t in texts]
    label = list(range(len(texts)))
    for a, x in enumerate(sets):
        for b, y in enumerate(sets[:a]):
            if x and y and 100 * len(x & y) >= percent * len(x | y) and label[a] != label[b]:
                low, high = sorted((label[a], label[b]))
                label = [low if k == high else k for k in label]
    docs = spark.createDataFrame([(k, t, k, "clash") for k, t in enumerate(texts)], "doc_id long, text string, n long, node string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.ngram_join(docs, percent).collect()}
    assert got == {k: (len(s), label[k]) for k, s in enumerate(sets)}


def test_odd_rows(spark):
    text = " ".join(map(str, range(40)))
    rows = [(None, text), (4, text), (4, text), (None, "alone"), (None, None)]
    got = ngram_join.ngram_join(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, got), key=str) == sorted([(None, 36, 4), (4, 36, 4), (4, 36, 4), (None, 1, None), (None, 0, None)], key=str)
    assert ngram_join.ngram_join(spark.createDataFrame([], "doc_id long, text string")).count() == 0
