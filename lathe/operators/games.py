"""Operators over league game rows (``name, time, result, hosts, game``).

A game usually has two rows, one per team, carrying the same score string.  Standings count rows
as given (both rows of a game, and repeated rows, each count), which doubles counts but not rates.
Tallies explode each row into two outcome rows and aggregate per team with partial aggregation,
so no task ever holds a whole team's history.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lathe.functions.games import AWAY, HOME, LOSS, TIE, WIN, normalize_aliases, parse_game, season_label
from lathe.functions.times import epoch_seconds_to_wall_clock, wall_clock_to_epoch_seconds

DEFAULT_START = "2019-10-01 00:00:00"
DEFAULT_END = "2020-04-01 00:00:00"


def _ntz(text: str):
    return F.lit(text).cast("timestamp_ntz")


def filter_time_range(games: DataFrame, start: str = DEFAULT_START, end: str = DEFAULT_END,
                      column: str = "time") -> DataFrame:
    """Rows strictly inside ``(start, end)``; rows on a bound or with a null time are left out.

    Written as two comparisons so the parquet or JDBC scan receives both as pushed filters.
    """
    return games.filter((F.col(column) > _ntz(start)) & (F.col(column) < _ntz(end)))


def count_rows(df: DataFrame) -> DataFrame:
    """One row: ``rows``, the number of input rows."""
    return df.agg(F.count(F.lit(1)).alias("rows"))


def normalize_game_aliases(games: DataFrame, aliases: Mapping[str, str] | None = None) -> DataFrame:
    """Every alias rewritten in ``name`` and ``game`` (literal, case-sensitive)."""
    return games.select(
        normalize_aliases("name", aliases).alias("name"), "time", "result", "hosts",
        normalize_aliases("game", aliases).alias("game"),
    )


def with_parsed(games: DataFrame, aliases: Mapping[str, str] | None = None) -> DataFrame:
    """Adds ``p``, the parsed score struct (``one, score1, two, score2, ok``)."""
    return games.withColumn("p", parse_game("game", aliases))


def parse_games(games: DataFrame, aliases: Mapping[str, str] | None = None) -> tuple[DataFrame, DataFrame]:
    """``(parsed, malformed)``: parsed rows with both names and scores; malformed rows unchanged."""
    parsed = with_parsed(games, aliases)
    good = parsed.filter(F.col("p.ok")).select(
        "name", "time", "game", F.col("p.one").alias("one"), F.col("p.score1").alias("score1"),
        F.col("p.two").alias("two"), F.col("p.score2").alias("score2"))
    bad = parsed.filter(~F.col("p.ok")).drop("p")
    return good, bad


def game_outcomes(games: DataFrame, aliases: Mapping[str, str] | None = None) -> DataFrame:
    """Two outcome rows per parsed, untied row: ``time, team, opponent, points, against, won``."""
    parsed = with_parsed(games, aliases).filter(F.col("p.ok") & (F.col("p.score1") != F.col("p.score2")))
    sides = F.array(
        F.struct(F.col("p.one").alias("team"), F.col("p.two").alias("opponent"),
                 F.col("p.score1").alias("points"), F.col("p.score2").alias("against")),
        F.struct(F.col("p.two").alias("team"), F.col("p.one").alias("opponent"),
                 F.col("p.score2").alias("points"), F.col("p.score1").alias("against")),
    )
    return (
        parsed.select("time", F.inline(sides))
        .withColumn("won", F.col("points") > F.col("against"))
    )


def team_tally(outcomes: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Wins and games per team (and any extra grouping keys) from outcome rows."""
    keys = keys or ["team"]
    return outcomes.groupBy(*keys).agg(
        F.count_if("won").alias("wins"), F.count(F.lit(1)).alias("games"))


def win_rates(tally: DataFrame) -> DataFrame:
    """Adds ``win_rate = wins / games``."""
    return tally.withColumn("win_rate", F.col("wins") / F.col("games"))


def rank_standings(standings: DataFrame, partition: list[str] | None = None) -> DataFrame:
    """Adds ``rank``: 1-based, by win rate descending then team ascending; no shared ranks.

    Applied to team-level rows only (one per team, or per season and team), never to raw games.
    """
    w = Window.orderBy(F.desc("win_rate"), F.asc("team"))
    if partition:
        w = Window.partitionBy(*partition).orderBy(F.desc("win_rate"), F.asc("team"))
    return standings.withColumn("rank", F.row_number().over(w).cast("int"))


def standings(games: DataFrame, start: str = DEFAULT_START, end: str = DEFAULT_END,
              aliases: Mapping[str, str] | None = None) -> DataFrame:
    """Teams by win rate over games strictly inside ``(start, end)``."""
    outcomes = game_outcomes(filter_time_range(games.select("time", "game"), start, end), aliases)
    return rank_standings(win_rates(team_tally(outcomes))).select("team", "wins", "games", "win_rate", "rank")


def standings_by_season(games: DataFrame, aliases: Mapping[str, str] | None = None,
                        start_month: int = 7) -> DataFrame:
    """Standings for every season (``'Y-yy'``), ranked within the season."""
    outcomes = game_outcomes(games.select("time", "game").filter(F.col("time").isNotNull()), aliases)
    tally = team_tally(outcomes.withColumn("season", season_label("time", start_month)), ["season", "team"])
    return rank_standings(win_rates(tally), ["season"]).select(
        "season", "team", "wins", "games", "win_rate", "rank")


def home_away_splits(games: DataFrame, aliases: Mapping[str, str] | None = None) -> DataFrame:
    """Per team and home/away value: wins, losses, ties and ``wins / (wins + losses)``."""
    res = F.col("result")
    return (
        games.filter(F.col("hosts").isNotNull() & res.isNotNull())
        .select(normalize_aliases("name", aliases).alias("team"), "hosts", "result")
        .groupBy("team", "hosts")
        .agg(F.count_if(res == WIN).alias("wins"), F.count_if(res == LOSS).alias("losses"),
             F.count_if(res == TIE).alias("ties"))
        .withColumn("win_rate", F.try_divide(F.col("wins"), F.col("wins") + F.col("losses")).cast("double"))
    )


def home_advantage_by_season(games: DataFrame, aliases: Mapping[str, str] | None = None,
                             start_month: int = 7) -> DataFrame:
    """League-wide home and away records per season, from each row's own result and home/away.

    ``home_win_rate`` is home wins over home wins and losses (ties left out); a value above 0.5
    means home teams win more often that season.
    """
    res, hosts = F.col("result"), F.col("hosts")
    rows = games.filter(F.col("time").isNotNull() & hosts.isNotNull() & res.isNotNull())
    tally = (
        rows.withColumn("season", season_label("time", start_month))
        .groupBy("season")
        .agg(F.count_if((hosts == HOME) & (res == WIN)).alias("home_wins"),
             F.count_if((hosts == HOME) & (res == LOSS)).alias("home_losses"),
             F.count_if((hosts == AWAY) & (res == WIN)).alias("away_wins"),
             F.count_if((hosts == AWAY) & (res == LOSS)).alias("away_losses"),
             F.count_if(res == TIE).alias("ties"))
    )
    return tally.withColumn(
        "home_win_rate",
        F.try_divide(F.col("home_wins"), F.col("home_wins") + F.col("home_losses")).cast("double"))


def _game_groups(games: DataFrame, aliases: Mapping[str, str] | None) -> DataFrame:
    """Rows with a time and a well-formed game, with the parsed struct."""
    return with_parsed(games.filter(F.col("time").isNotNull()), aliases).filter(F.col("p.ok"))


def canonical_games(games: DataFrame, aliases: Mapping[str, str] | None = None) -> DataFrame:
    """One row per game (distinct time and score text) with both teams, scores and its row count."""
    # The parsed fields are a function of the game text, so they ride along as grouping keys.
    return (
        _game_groups(games, aliases)
        .select("time", "game", F.col("p.one").alias("one"), F.col("p.score1").alias("score1"),
                F.col("p.two").alias("two"), F.col("p.score2").alias("score2"))
        .groupBy("time", "game", "one", "score1", "two", "score2")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def check_game_rows(games: DataFrame, aliases: Mapping[str, str] | None = None) -> DataFrame:
    """Games whose rows are not exactly one per team with results agreeing with the score."""
    g = _game_groups(games, aliases).withColumn("team", normalize_aliases("name", aliases))
    p = F.col("p")
    expected = (
        F.when(F.col("team") == p["one"],
               F.when(p["score1"] > p["score2"], WIN).when(p["score1"] < p["score2"], LOSS).otherwise(TIE))
        .when(F.col("team") == p["two"],
              F.when(p["score2"] > p["score1"], WIN).when(p["score2"] < p["score1"], LOSS).otherwise(TIE))
    )
    mismatch = F.coalesce(F.col("result") != expected, F.lit(True))
    return (
        g.groupBy("time", "game")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("team").alias("distinct_names"),
             F.count_if(mismatch).alias("mismatches"))
        .filter((F.col("rows") != 2) | (F.col("distinct_names") != 2) | (F.col("mismatches") > 0))
    )


def head_to_head(games: DataFrame, aliases: Mapping[str, str] | None = None) -> DataFrame:
    """Wins and games of every ordered (team, opponent) pair, each game counted once."""
    unique = canonical_games(games, aliases).filter(F.col("score1") != F.col("score2"))
    pairs = F.array(
        F.struct(F.col("one").alias("team"), F.col("two").alias("opponent"),
                 (F.col("score1") > F.col("score2")).alias("won")),
        F.struct(F.col("two").alias("team"), F.col("one").alias("opponent"),
                 (F.col("score2") > F.col("score1")).alias("won")),
    )
    return (
        unique.select(F.inline(pairs))
        .groupBy("team", "opponent")
        .agg(F.count_if("won").alias("wins"), F.count(F.lit(1)).alias("games"))
    )


def convert_epoch_seconds(games: DataFrame, zone: str = "+08:00") -> DataFrame:
    """Each row's time as epoch seconds (wall clock read in ``zone``) and back to wall clock."""
    epoch = wall_clock_to_epoch_seconds("time", zone)
    return games.select("name", "time", epoch.alias("epoch_s")).withColumn(
        "back", epoch_seconds_to_wall_clock("epoch_s", zone))
