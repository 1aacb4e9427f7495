"""Features per tool life and to date, on made-up messages and the given tables."""

from __future__ import annotations

import bisect
import datetime as dt
import math
import re

import pytest

from lathe.functions.validate import LINE_PATTERN
from lathe.operators import to_date
from lathe.operators.asof import with_latest_event
from lathe.operators.tool_life import tool_life_features
from lathe.plans import signals as S
from lathe.sources.tables import read_table
from tests.conftest import duck_rows, rows_of

MESSAGES = "topic string, partition int, offset long, ts_ms long, value string"


def _signals(spark, stamps_and_values):
    rows = [("t", 0, k, ts, f"1448.1\t{v}") for k, (ts, v) in enumerate(stamps_and_values)]
    return spark.createDataFrame([*rows, rows[0]], MESSAGES)


def test_rows_meet_the_latest_event(spark):
    """Ranges of 7 leave some without events and some without rows."""
    times, events = [-9, 0, 3, 3, 20, 21, 50, 99], [0, 3, 22, 23, 24, 60]
    got = with_latest_event(spark.createDataFrame([(t, "x") for t in times] + [(None, "x")], "at long, name string"),
                            spark.createDataFrame([(t,) for t in [*events, 3, None]], "at long"), "at", 7).collect()
    n = lambda t: bisect.bisect_right(events, t)
    assert sorted(map(tuple, got), key=str) == sorted(((t, "x", n(t), events[n(t) - 1] if n(t) else None) for t in times), key=str)


def test_reading_at_the_change_belongs_to_the_new_tool(spark):
    signals = _signals(spark, [(5, 1.0), (10, 3.0), (10, 5.0), (19, 7.0), (20, 9.0)])
    notes = spark.createDataFrame([("n", 0, k, ts, v) for k, (ts, v) in enumerate(
        [(10, "已换刀 ok"), (10, "换刀"), (15, "tool"), (20, "换刀"), (30, "换刀"), (40, None)])], MESSAGES)
    got = {r.life: tuple(r)[1:6] for r in tool_life_features(signals, notes).collect()}
    assert got == {0: (None, 10, 1, 1.0, 1.0), 1: (10, 20, 3, 5.0, 3.0), 2: (20, 30, 1, 9.0, 9.0)}
    alone = tool_life_features(signals, notes.limit(0)).collect()
    assert [tuple(r)[:4] for r in alone] == [(0, None, None, 5)]


@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_tool_lives_of_the_given_tables(spark, request, folder):
    tables = request.getfixturevalue(folder)
    assert rows_of(S.tool_life_features(spark, tables)) == duck_rows(S.TOOL_LIFE_FEATURES_SQL, tables, ["signal_messages", "text_messages"])


def test_features_to_date(spark, sf, tmp_path):
    """Days added one after the other, one of them twice, give what a single pass gives."""
    messages = read_table(spark, sf, "signal_messages").where("topic = 'spindle-raw'")
    stamps = sorted(r[0] for r in messages.select("ts_ms").collect())
    day_ms, shift = 86_400_000, 28_800_000
    cut = (stamps[len(stamps) // 2] + shift) // day_ms * day_ms - shift
    path = str(tmp_path / "summaries")
    first, rest = messages.where(f"ts_ms < {cut}"), messages.where(f"ts_ms >= {cut}")
    for part in (first, rest, first):
        to_date.add_days(part, path)
    got = to_date.features_to_date(to_date.stored_summaries(spark, path)).collect()
    readings = {}
    for key, slot, ts, value in {((r.partition, r.offset), r.value[3], r.ts_ms, float(r.value.split("\t")[1]))
                                 for r in messages.collect() if r.value and re.match(LINE_PATTERN.replace(r"\z", r"\Z"), r.value)}:
        day = dt.date(1970, 1, 1) + dt.timedelta(days=(ts + shift) // day_ms)
        readings.setdefault(float(slot), []).append((day, value))
    assert len(got) == sum(len({d for d, _ in v}) for v in readings.values())
    for r in got:
        known = sorted(v for d, v in readings[r.time_slot] if d <= r.day)
        n = len(known)
        assert (r.readings, r.min_value, r.max_value) == (n, known[0], known[-1])
        assert math.isclose(r.average_value, sum(known) / n, rel_tol=1e-9, abs_tol=1e-9)
        assert math.isclose(r.root_mean_square, math.sqrt(sum(v * v for v in known) / n), rel_tol=1e-9)
        assert bisect.bisect_right(known, r.median_value) >= 0.49 * n and n - bisect.bisect_left(known, r.median_value) >= 0.49 * n
