"""Property tests: the Spark column rules agree with plain-Python statements of the same rules.

Each example is a batch of generated strings evaluated in one Spark job.
"""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from lathe.functions.games import parse_game
from lathe.functions.text import words
from lathe.functions.validate import is_well_formed_line, line_problem

READING = re.compile(r"[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
TOKEN = re.compile(r"([0-9]+(\.[0-9]*)?|\.[0-9]+)")


def py_problem(v: str | None) -> str | None:
    if v is None:
        return "null"
    f = v.split("\t")
    if len(f) < 2 or f[1] == "":
        return "no_reading"
    t = f[0]
    if not (TOKEN.fullmatch(t) and len(t) >= 4 and t[3] in "0123456789"):
        return "bad_token"
    if not READING.fullmatch(f[1]):
        return "bad_reading"
    return None


def py_game(g: str | None):
    if g is None or "-" not in g:
        return None
    g = g.replace("76人", "七六人")
    parts = g.split("-")
    out = []
    for part in parts[:2]:
        name = re.search(r"[一-鿿]+", part)
        score = re.search(r"[0-9]+", part)
        if not name or not score:
            return None
        out += [name.group(0), int(score.group(0))]
    return tuple(out)


line_chars = st.sampled_from(list("0123456789") * 3 + list(".\t+-eE a,"))
lines = st.lists(st.one_of(st.none(), st.text(line_chars, max_size=14)), min_size=50, max_size=300)
game_chars = st.sampled_from(list("0123456789") * 2 + list("-- 湖人快船七六") + ["76人", "a", "—"])
games = st.lists(st.one_of(st.none(), st.lists(game_chars, max_size=12).map("".join)), min_size=50, max_size=300)
text_chars = st.sampled_from(list("ab A") + [" ", " ", "\t", "　", "\n"])
texts = st.lists(st.one_of(st.none(), st.text(text_chars, max_size=12)), min_size=50, max_size=300)

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(lines)
def test_line_rules_agree(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "value string")
    got = [(r.ok, r.why) for r in df.select(is_well_formed_line("value").alias("ok"),
                                            line_problem("value").alias("why")).collect()]
    want = [(py_problem(v) is None, py_problem(v)) for v in values]
    assert got == want


@SETTINGS
@given(games)
def test_game_parser_agrees(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "game string")
    got = []
    for r in df.select(parse_game("game").alias("p")).collect():
        p = r.p
        got.append((p.one, p.score1, p.two, p.score2) if p.ok else None)
    want = [py_game(v) for v in values]
    assert got == want


@SETTINGS
@given(texts)
def test_word_split_agrees(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "value string")
    got = [r.w for r in df.select(words("value").alias("w")).collect()]
    want = [[w for w in (v or "").split(" ") if w] for v in values]
    assert got == want


messages = st.dictionaries(st.tuples(st.integers(0, 3), st.integers(0, 40)), st.integers(0, 10**6),
                           min_size=1, max_size=120)


@SETTINGS
@given(messages, st.lists(st.integers(0, 200), max_size=40))
def test_late_and_retry_match_sequential_scan(spark, stamps, copies):
    """Range-split windows give what a sequential pass over each partition gives.

    Rows with the same partition and offset are exact copies, as in a message dump.
    """
    from lathe.operators.messages import late_messages, retried_messages

    msgs = [("t", p, o, ts, f"v{ts % 3}") for (p, o), ts in stamps.items()]
    msgs += [msgs[i % len(msgs)] for i in copies]
    df = spark.createDataFrame(msgs, "topic string, partition int, offset long, ts_ms long, value string")
    uniq = {}
    for m in msgs:
        uniq.setdefault((m[1], m[2]), m)
    late, retry = set(), set()
    for p in {k[0] for k in uniq}:
        seq = sorted((v for k, v in uniq.items() if k[0] == p), key=lambda m: m[2])
        hi = None
        for i, m in enumerate(seq):
            if hi is not None and m[3] < hi:
                late.add((p, m[2], hi - m[3]))
            hi = m[3] if hi is None else max(hi, m[3])
            if i and seq[i - 1][4] == m[4]:
                retry.add((p, m[2], seq[i - 1][2]))
    for width in (1, 5):
        got_late = {(r.partition, r.offset, r.lateness_ms) for r in late_messages(df, width).collect()}
        got_retry = {(r.partition, r.offset, r.previous_offset) for r in retried_messages(df, width).collect()}
        assert got_late == late
        assert got_retry == retry
