"""Schedule-adjusted ratings against a direct solution of the linear system."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import numpy as np
import pytest

from lathe.operators import ratings
from lathe.operators.ratings import schedule_adjusted_ratings
from lathe.plans import games as G

TEAMS = ["红队", "蓝队", "绿队", "黄队", "白队", "黑队", "东队", "西队", "南队", "七六人"]


def _direct(played: list[tuple[str, str, int, str, int]]) -> dict[tuple[str, str], tuple[int, float, float]]:
    """Games, margin and rating by season and team; least squares gives the solution that sums to zero per linked group."""
    seasons = defaultdict(list)
    for season, one, a, two, b in played:
        seasons[season].append((one, a, two, b))
    out = {}
    for season, games in seasons.items():
        names = sorted({t for g in games for t in (g[0], g[2])})
        at = {t: k for k, t in enumerate(names)}
        left, lead = np.zeros((len(names), len(names))), np.zeros(len(names))
        for one, a, two, b in games:
            i, j = at[one], at[two]
            left[i, i] += 1
            left[j, j] += 1
            left[i, j] -= 1
            left[j, i] -= 1
            lead[i] += a - b
            lead[j] += b - a
        rating = np.linalg.lstsq(left, lead, rcond=None)[0]
        out |= {(season, t): (int(left[k, k]), lead[k] / left[k, k], rating[k]) for t, k in at.items()}
    return out


def _check(got, want):
    assert len(got) == len(want)
    for r in got:
        games, margin, rating = want[r.season, r.team]
        assert r.games == games and r.margin == pytest.approx(margin, abs=1e-9) and r.rating == pytest.approx(rating, abs=1e-7)


@pytest.mark.parametrize("direct", [1000, 5])
def test_matches_direct_solution(spark, monkeypatch, direct):
    """One season in which all meet, one that falls into two groups and a pair, and one that is a chain.

    With the low bound, all of them are solved by rounds.
    """
    monkeypatch.setattr(ratings, "DIRECT_TEAMS", direct)
    r = random.Random(4)
    chain = [f"{a}队" for a in "甲乙丙丁戊己庚辛壬癸子丑"]
    meetings = [(2016, *r.sample(TEAMS, 2)) for _ in range(60)]
    meetings += [(2017, *r.sample(part, 2)) for part in (TEAMS[:4], TEAMS[4:8], TEAMS[8:]) for _ in range(9)]
    meetings += [(2018, a, b) for a, b in zip(chain[:-1], chain[1:], strict=True)]
    rows, played = [], set()
    for k, (year, one, two) in enumerate(meetings):
        a, b = r.sample(range(80, 130), 2)
        when = dt.datetime(year, r.choice([7, 10, 12]), 1) + dt.timedelta(hours=k)
        game = f"{one}{a}-{b}{two}".replace("七六人", "76人")
        rows += [(when, game)] * r.randint(1, 3)
        played.add((f"{year}-{(year + 1) % 100}", one, a, two, b, when))
    rows += [(None, rows[0][1]), (rows[0][0], "红队90-90蓝队"), (rows[0][0], "红队90-80红队"), (rows[0][0], None), (rows[0][0], "红队")]
    got = schedule_adjusted_ratings(spark.createDataFrame(rows, "time timestamp_ntz, game string")).collect()
    _check(got, _direct([p[:5] for p in played]))


@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_given_tables(spark, request, folder):
    tables = request.getfixturevalue(folder)
    games = [(r.season, r.one, r.score1, r.two, r.score2) for r in
             _labelled(G.games_canonical(spark, tables)).where("score1 != score2 and one != two").collect()]
    _check(G.schedule_adjusted_ratings(spark, tables).collect(), _direct(games))


def _labelled(games):
    from lathe.functions.games import season_label

    return games.withColumn("season", season_label("time"))


def test_no_games(spark):
    assert schedule_adjusted_ratings(spark.createDataFrame([], "time timestamp_ntz, game string")).count() == 0
