"""Game jobs against DuckDB statements, the built example table and the laws of each result."""

from __future__ import annotations

import datetime as dt

import pytest

from lathe.operators import games as G
from lathe.plans import games as P
from tests.conftest import duck_rows, rows_of

CASES = [
    (P.team_standings, P.TEAM_STANDINGS_SQL),
    (P.team_tally, P.TEAM_TALLY_SQL),
    (P.game_outcomes, P.GAME_OUTCOMES_SQL),
    (P.parse_games, P.PARSE_GAMES_SQL),
    (P.normalize_aliases, P.NORMALIZE_ALIASES_SQL),
    (P.filter_time_range, P.FILTER_TIME_RANGE_SQL),
    (P.count_games, P.COUNT_GAMES_SQL),
    (P.standings_by_season, P.STANDINGS_BY_SEASON_SQL),
    (P.home_away_splits, P.HOME_AWAY_SPLITS_SQL),
    (P.games_canonical, P.GAMES_CANONICAL_SQL),
    (P.head_to_head, P.HEAD_TO_HEAD_SQL),
    (P.check_game_rows, P.CHECK_GAME_ROWS_SQL),
    (P.convert_epoch_seconds, P.CONVERT_EPOCH_SECONDS_SQL),
    (P.team_win_rate, P.TEAM_WIN_RATE_SQL),
    (P.rank_standings, P.RANK_STANDINGS_SQL),
    (P.extract_name_score, P.EXTRACT_NAME_SCORE_SQL),
    (P.home_advantage_by_season, P.HOME_ADVANTAGE_BY_SEASON_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_against_duckdb(spark, request, job, sql, folder):
    tables_dir = request.getfixturevalue(folder)
    assert rows_of(job(spark, tables_dir)) == duck_rows(sql, tables_dir, ["games"])


def _games(spark, rows):
    return spark.createDataFrame(
        [("x", dt.datetime.fromisoformat(t) if t else None, None, None, g) for t, g in rows],
        "name string, time timestamp_ntz, result string, hosts string, game string")


def test_example_standings(spark):
    rows = [
        ("2019-10-23 10:30:00", "湖人102-112快船"),
        ("2019-10-23 10:30:00", "湖人102-112快船"),
        ("2019-10-24 07:30:00", "凯尔特人93-10776人"),
        ("2019-12-31 12:00:00", "湖人120-11076人"),
        ("2020-01-10 11:00:00", "湖人100-100快船"),
        ("2019-10-01 00:00:00", "湖人99-90快船"),
        ("2020-04-01 00:00:00", "湖人99-90快船"),
        ("2019-11-01 00:00:00", "湖人102"),
        ("2019-11-01 00:00:00", "湖人-112快船"),
        ("2019-11-01 00:00:00", "LAL102-112LAC"),
        ("2019-11-01 00:00:00", None),
        (None, "湖人99-90快船"),
    ]
    got = [(r.team, r.wins, r.games, round(r.win_rate, 6), r.rank)
           for r in G.standings(_games(spark, rows)).orderBy("rank").collect()]
    assert got == [("快船", 2, 2, 1.0, 1), ("七六人", 1, 2, 0.5, 2), ("湖人", 1, 3, 0.333333, 3),
                   ("凯尔特人", 0, 1, 0.0, 4)]


def test_tally_laws(spark, odd):
    rows = P.team_tally(spark, odd).collect()
    assert sum(r.games for r in rows) == 2 * sum(r.wins for r in rows)
    outcomes = P.game_outcomes(spark, odd).collect()
    assert 2 * sum(1 for r in outcomes if r.won) == len(outcomes)


def test_head_to_head_law(spark, odd):
    rec = {(r.team, r.opponent): (r.wins, r.games) for r in P.head_to_head(spark, odd).collect()}
    for (a, b), (w, g) in rec.items():
        assert rec[(b, a)][1] == g
        assert w + rec[(b, a)][0] == g


def test_epoch_round_trip(spark, odd):
    for r in P.convert_epoch_seconds(spark, odd).collect():
        assert r.back == r.time
    one = _games(spark, [("2019-10-01 00:00:00", "a")])
    assert G.convert_epoch_seconds(one).first().epoch_s == 1569859200
