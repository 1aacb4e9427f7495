"""Word jobs against DuckDB statements, and the sketches against exact counts."""

from __future__ import annotations

from collections import Counter

import pytest

from lathe.functions.text import is_not_blank, words
from lathe.plans import words as J
from tests.conftest import duck_rows, rows_of

CASES = [
    (J.word_count, J.WORD_COUNT_SQL),
    (J.top_words, J.TOP_WORDS_SQL),
    (J.filter_not_blank, J.FILTER_NOT_BLANK_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_against_duckdb(spark, request, job, sql, folder):
    tables_dir = request.getfixturevalue(folder)
    assert rows_of(job(spark, tables_dir)) == duck_rows(sql, tables_dir, ["text_messages"])


def _exact(spark, tables_dir):
    rows = spark.read.parquet(f"{tables_dir}/text_messages.parquet").dropDuplicates(
        ["topic", "partition", "offset"]).collect()
    per_topic: dict[str, Counter] = {}
    for r in rows:
        c = per_topic.setdefault(r.topic, Counter())
        for w in (r.value or "").split(" "):
            if w:
                c[w] += 1
    return per_topic


@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_approx_distinct_within_five_percent(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    exact = _exact(spark, tables_dir)
    got = {r.topic: r for r in J.approx_distinct_words(spark, tables_dir).collect()}
    assert set(got) == {t for t, c in exact.items() if c}
    for t, c in exact.items():
        assert got[t].words == sum(c.values())
        assert abs(got[t].distinct_words - len(c)) <= 0.05 * len(c)


@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_heavy_hitters_bounds(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    total = Counter()
    for c in _exact(spark, tables_dir).values():
        total.update(c)
    n = sum(total.values())
    got = {r.word: r["count"] for r in J.heavy_hitter_words(spark, tables_dir).collect()}
    for w, c in total.items():
        if c >= 0.01 * n:
            assert w in got
        if c < 0.009 * n:
            assert w not in got
    for w, est in got.items():
        assert abs(est - total[w]) <= 0.001 * n


def test_word_rules(spark):
    # Made-up message values for the test.
    vals = [("a b a",), ("b  c ",), ("　",), ("x\ty",), (None,), ("",), (" \t\n",), (" ",)]
    df = spark.createDataFrame(vals, "value string")
    got = [r.w for r in df.select(words("value").alias("w")).collect()]
    assert got == [["a", "b", "a"], ["b", "c"], ["　"], ["x\ty"], [], [], ["\t\n"], [" "]]
    kept = [r.value for r in df.filter(is_not_blank("value")).collect()]
    assert kept == ["a b a", "b  c ", "　", "x\ty", " "]
