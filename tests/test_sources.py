"""Sources and sinks: catalog partitions, JDBC (embedded Derby, in-process), quarantine writes."""

from __future__ import annotations

import tempfile
from lathe.plans import games as G
from lathe.plans import signals as S
from tests.conftest import rows_of

DERBY = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}


def _derby_url() -> str:
    return f"jdbc:derby:{tempfile.mkdtemp(prefix='lathe-db-')}/db;create=true"


def test_standings_observation_counts_malformed(spark, odd):
    from lathe.operators import games as GO

    games = spark.read.parquet(f"{odd}/games.parquet")
    result, obs = G.observed_standings(games)
    assert rows_of(result) == rows_of(G.team_standings(spark, odd))
    in_range = GO.filter_time_range(games)
    assert obs.get["rows"] == in_range.count()
    assert obs.get["malformed"] == GO.parse_games(in_range)[1].count()


def test_parse_games_quarantine(spark, odd):
    d = tempfile.mkdtemp(prefix="lathe-q-")
    parsed = G.parse_games_with_quarantine(spark, odd, "games_quarantine", f"{d}/q")
    total = spark.read.parquet(f"{odd}/games.parquet").count()
    assert parsed.count() + spark.table("games_quarantine").count() == total
