"""Recent form and feature drift, with windows cut into blocks."""

from __future__ import annotations

import datetime as dt

import pytest

from lathe.operators.form import latest_form, rolling_win_rate
from lathe.plans import games as G
from lathe.plans import signals as S
from tests.conftest import duck_rows, rows_of


def test_few_games_and_equal_times(spark):
    """The made-up games of one team: two at the same time, one repeated, and a gap of two years."""
    at = [dt.datetime(2017, 1, 30), dt.datetime(2017, 2, 1), dt.datetime(2017, 2, 1), dt.datetime(2019, 3, 1)]
    rows = list(zip(at, ["甲90-80乙", "丙70-99甲", "丁99-70甲", "甲88-80乙"], strict=True))
    rolling = rolling_win_rate(spark.createDataFrame([*rows, rows[0], (None, rows[0][1])], "time timestamp_ntz, game string"), 3)
    got = [(r.game, r.games, r.wins) for r in rolling.where("team = '甲'").orderBy("time", "game").collect()]
    assert got == [("甲90-80乙", 1, 1), ("丁99-70甲", 2, 1), ("丙70-99甲", 3, 2), ("甲88-80乙", 3, 2)]
    assert {r.team: r.game for r in latest_form(rolling).collect()} == {"甲": "甲88-80乙", "乙": "甲88-80乙", "丙": "丙70-99甲", "丁": "丁99-70甲"}


@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_given_tables(spark, request, folder):
    tables = request.getfixturevalue(folder)
    assert rows_of(G.rolling_win_rate(spark, tables)) == duck_rows(G.ROLLING_WIN_RATE_SQL, tables, ["games"])
    drift = S.slot_feature_drift(spark, tables)
    assert rows_of(drift.drop("run_at")) == duck_rows(f"SELECT * EXCLUDE run_at FROM ({S.SLOT_FEATURE_DRIFT_SQL})", tables, ["feature_runs"])
