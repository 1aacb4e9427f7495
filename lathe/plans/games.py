"""Jobs over league game rows: parsing, standings, season tables and consistency checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lathe.operators import games as G
from lathe.sources.tables import read_table

# DuckDB statement of the score-string parser: a CTE named ``ok`` holding the games rows that parse,
# with one, score1, two, score2.
PARSED_GAMES_SQL = """
parsed AS (
  SELECT *,
    regexp_extract(parts[1], '[\\x{4E00}-\\x{9FFF}]+', 0) AS one,
    TRY_CAST(regexp_extract(parts[1], '[0-9]+', 0) AS BIGINT) AS score1,
    regexp_extract(parts[2], '[\\x{4E00}-\\x{9FFF}]+', 0) AS two,
    TRY_CAST(regexp_extract(parts[2], '[0-9]+', 0) AS BIGINT) AS score2
  FROM (SELECT *, string_split(replace(game, '76人', '七六人'), '-') AS parts FROM games)
),
ok AS (
  SELECT * FROM parsed
  WHERE game IS NOT NULL AND strpos(game, '-') > 0 AND one <> '' AND two <> ''
    AND score1 IS NOT NULL AND score2 IS NOT NULL
)"""

OUTCOMES_SQL = """
outcomes AS (
  SELECT time, one AS team, two AS opponent, score1 AS points, score2 AS against, score1 > score2 AS won
  FROM ok WHERE score1 <> score2
  UNION ALL
  SELECT time, two, one, score2, score1, score2 > score1 FROM ok WHERE score1 <> score2
)"""

RANGE_SQL = "time > TIMESTAMP '2019-10-01 00:00:00' AND time < TIMESTAMP '2020-04-01 00:00:00'"

TEAM_STANDINGS_SQL = f"""
WITH {PARSED_GAMES_SQL}, {OUTCOMES_SQL},
tally AS (SELECT team, CAST(count_if(won) AS BIGINT) AS wins, count(*) AS games
          FROM outcomes WHERE {RANGE_SQL} GROUP BY team)
SELECT team, wins, games, wins / games AS win_rate,
       CAST(row_number() OVER (ORDER BY wins / games DESC, team ASC) AS INTEGER) AS rank
FROM tally
"""

TEAM_TALLY_SQL = f"""
WITH {PARSED_GAMES_SQL}, {OUTCOMES_SQL}
SELECT team, CAST(count_if(won) AS BIGINT) AS wins, count(*) AS games FROM outcomes GROUP BY team
"""

GAME_OUTCOMES_SQL = f"""
WITH {PARSED_GAMES_SQL}, {OUTCOMES_SQL}
SELECT time, team, opponent, points, against, won FROM outcomes
"""

PARSE_GAMES_SQL = f"""
WITH {PARSED_GAMES_SQL}
SELECT name, time, game, one, score1, two, score2 FROM ok
"""

NORMALIZE_ALIASES_SQL = """
SELECT replace(name, '76人', '七六人') AS name, time, result, hosts, replace(game, '76人', '七六人') AS game
FROM games
"""

FILTER_TIME_RANGE_SQL = f"SELECT name, time, result, hosts, game FROM games WHERE {RANGE_SQL}"

COUNT_GAMES_SQL = f"SELECT count(*) AS rows FROM games WHERE {RANGE_SQL}"

STANDINGS_BY_SEASON_SQL = f"""
WITH {PARSED_GAMES_SQL}, {OUTCOMES_SQL},
seasoned AS (
  SELECT *, CAST(CASE WHEN month(time) >= 7 THEN year(time) ELSE year(time) - 1 END AS INTEGER) AS y
  FROM outcomes WHERE time IS NOT NULL
),
tally AS (
  SELECT y::VARCHAR || '-' || lpad(((y + 1) % 100)::VARCHAR, 2, '0') AS season, team,
         CAST(count_if(won) AS BIGINT) AS wins, count(*) AS games
  FROM seasoned GROUP BY 1, 2
)
SELECT season, team, wins, games, wins / games AS win_rate,
       CAST(row_number() OVER (PARTITION BY season ORDER BY wins / games DESC, team ASC) AS INTEGER) AS rank
FROM tally
"""

HOME_AWAY_SPLITS_SQL = """
SELECT replace(name, '76人', '七六人') AS team, hosts,
       CAST(count_if(result = '胜') AS BIGINT) AS wins, CAST(count_if(result = '负') AS BIGINT) AS losses,
       CAST(count_if(result = '平') AS BIGINT) AS ties,
       CASE WHEN count_if(result = '胜') + count_if(result = '负') = 0 THEN NULL
            ELSE count_if(result = '胜') / (count_if(result = '胜') + count_if(result = '负')) END AS win_rate
FROM games WHERE hosts IS NOT NULL AND result IS NOT NULL GROUP BY 1, 2
"""

GAMES_CANONICAL_SQL = f"""
WITH {PARSED_GAMES_SQL}
SELECT time, game, any_value(one) AS one, any_value(score1) AS score1, any_value(two) AS two,
       any_value(score2) AS score2, count(*) AS rows
FROM ok WHERE time IS NOT NULL GROUP BY time, game
"""

HEAD_TO_HEAD_SQL = f"""
WITH {PARSED_GAMES_SQL},
g AS (SELECT DISTINCT time, game, one, score1, two, score2 FROM ok WHERE time IS NOT NULL AND score1 <> score2),
p AS (SELECT one AS team, two AS opponent, score1 > score2 AS won FROM g
      UNION ALL SELECT two, one, score2 > score1 FROM g)
SELECT team, opponent, CAST(count_if(won) AS BIGINT) AS wins, count(*) AS games FROM p GROUP BY 1, 2
"""

CHECK_GAME_ROWS_SQL = f"""
WITH {PARSED_GAMES_SQL},
r AS (
  SELECT time, game, replace(name, '76人', '七六人') AS team, result, one, two, score1, score2 FROM ok
  WHERE time IS NOT NULL
),
m AS (
  SELECT *, CASE WHEN team = one THEN (CASE WHEN score1 > score2 THEN '胜' WHEN score1 < score2 THEN '负' ELSE '平' END)
                 WHEN team = two THEN (CASE WHEN score2 > score1 THEN '胜' WHEN score2 < score1 THEN '负' ELSE '平' END)
            END AS expected
  FROM r
)
SELECT time, game, count(*) AS rows, count(DISTINCT team) AS distinct_names,
       CAST(count_if(coalesce(result <> expected, true)) AS BIGINT) AS mismatches
FROM m GROUP BY time, game
HAVING count(*) <> 2 OR count(DISTINCT team) <> 2 OR count_if(coalesce(result <> expected, true)) > 0
"""

CONVERT_EPOCH_SECONDS_SQL = """
SELECT name, time, CAST(epoch(time) AS BIGINT) - 8 * 3600 AS epoch_s, time AS back FROM games
"""


def _games(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "games")


def team_standings(spark: SparkSession, tables_dir: str, start: str = G.DEFAULT_START,
                   end: str = G.DEFAULT_END) -> DataFrame:
    """Teams ranked by win rate over games strictly inside the season range.

    Only the range is read from the source (pushed filters); ``observed_standings`` also counts
    the malformed games left out, in the same scan.
    """
    return G.standings(_games(spark, tables_dir), start, end)


def observed_standings(games: DataFrame, start: str = G.DEFAULT_START, end: str = G.DEFAULT_END):
    """Standings plus an ``Observation`` of the in-range rows and the malformed games left out.

    The range filter reaches the source (parquet or JDBC) as pushed predicates, so only rows in
    range are read; the counts come from the same scan when the result is written or collected.
    """
    from pyspark.sql import Observation
    from pyspark.sql import functions as F

    from lathe.functions.games import parse_game

    obs = Observation("games_quality")
    in_range = G.filter_time_range(games.select("time", "game"), start, end).observe(
        obs, F.count(F.lit(1)).alias("rows"), F.count_if(~parse_game("game")["ok"]).alias("malformed"))
    result = G.rank_standings(G.win_rates(G.team_tally(G.game_outcomes(in_range))))
    return result.select("team", "wins", "games", "win_rate", "rank"), obs


def reported_standings(games: DataFrame, start: str = G.DEFAULT_START, end: str = G.DEFAULT_END) -> DataFrame:
    """Standings stored once, with the rows in range and the malformed games left out reported in the log."""
    import logging

    from lathe.session import stored

    result, seen = observed_standings(games, start, end)
    result = stored(result, "standings")
    logging.getLogger("lathe").warning("standings: %d rows in range, %d malformed games left out",
                                       int(seen.get["rows"]), int(seen.get["malformed"]))
    return result


def season_standings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standings of the season range, reporting the malformed games left out."""
    return reported_standings(_games(spark, tables_dir))


def parse_games_with_quarantine(spark: SparkSession, tables_dir: str, quarantine_table: str,
                                quarantine_path: str | None = None) -> DataFrame:
    """Parsed games; rows whose score string does not parse are appended to ``quarantine_table``."""
    from lathe.sources import catalog

    parsed, malformed = G.parse_games(_games(spark, tables_dir))
    catalog.save_table(malformed, quarantine_table, mode="append", path=quarantine_path)
    return parsed


def team_tally(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time wins and games per team over every parsable game row."""
    return G.team_tally(G.game_outcomes(_games(spark, tables_dir).select("time", "game")))


def game_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One outcome row per team of every parsed, untied game row."""
    return G.game_outcomes(_games(spark, tables_dir)).select("time", "team", "opponent", "points", "against", "won")


def parse_games(spark: SparkSession, tables_dir: str, quarantine_table: str | None = None,
                quarantine_path: str | None = None) -> DataFrame:
    """Parsed games; with ``quarantine_table`` the rows that do not parse are appended to it."""
    if quarantine_table:
        return parse_games_with_quarantine(spark, tables_dir, quarantine_table, quarantine_path)
    return G.parse_games(_games(spark, tables_dir))[0]


def malformed_games(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Game rows whose score string does not parse."""
    return G.parse_games(_games(spark, tables_dir))[1]


def normalize_aliases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Game rows with team aliases rewritten to canonical names."""
    return G.normalize_game_aliases(_games(spark, tables_dir))


def filter_time_range(spark: SparkSession, tables_dir: str, start: str = G.DEFAULT_START,
                      end: str = G.DEFAULT_END) -> DataFrame:
    """Game rows strictly inside the season range."""
    return G.filter_time_range(_games(spark, tables_dir), start, end)


def count_games(spark: SparkSession, tables_dir: str, start: str = G.DEFAULT_START,
                end: str = G.DEFAULT_END) -> DataFrame:
    """Number of game rows strictly inside the season range, malformed games and ties included."""
    return G.count_rows(G.filter_time_range(_games(spark, tables_dir).select("time"), start, end))


def standings_by_season(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Win-rate standings of every season, ranked within the season."""
    return G.standings_by_season(_games(spark, tables_dir))


def home_away_splits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per team and home/away: wins, losses, ties and win rate from the rows' own results."""
    return G.home_away_splits(_games(spark, tables_dir))


def games_canonical(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per game with both teams, both scores and its number of rows."""
    return G.canonical_games(_games(spark, tables_dir))


def check_game_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Games whose rows are not one per team, repeat, or disagree with the score."""
    return G.check_game_rows(_games(spark, tables_dir))


def head_to_head(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wins and games of every team against every opponent, each game counted once."""
    return G.head_to_head(_games(spark, tables_dir))


def convert_epoch_seconds(spark: SparkSession, tables_dir: str, zone: str = "+08:00") -> DataFrame:
    """Game times as epoch seconds (wall clock read at UTC+8) and back, for a round-trip check."""
    return G.convert_epoch_seconds(_games(spark, tables_dir), zone)


def team_win_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Win rate per team over the season range; a winless team has 0.0, one with only ties is absent."""
    return team_standings(spark, tables_dir).select("team", "win_rate")


def rank_standings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All teams of the season range ordered by win rate, with the order as ``rank``."""
    return team_standings(spark, tables_dir).select("team", "win_rate", "rank")


def extract_name_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each game string's two halves as name and score text ('' where a half has none).

    Aliases are rewritten first, so a name starting with digits cannot run into a score.
    """
    from pyspark.sql import functions as F

    from lathe.functions.games import NAME_PATTERN, SCORE_PATTERN, normalize_aliases

    parts = F.split(normalize_aliases("game"), "-", -1)
    first, second = F.get(parts, 0), F.get(parts, 1)
    return _games(spark, tables_dir).select(
        "game",
        F.regexp_extract(first, NAME_PATTERN, 0).alias("one"),
        F.regexp_extract(first, SCORE_PATTERN, 0).alias("score1"),
        F.regexp_extract(second, NAME_PATTERN, 0).alias("two"),
        F.regexp_extract(second, SCORE_PATTERN, 0).alias("score2"),
    )


TEAM_WIN_RATE_SQL = f"SELECT team, win_rate FROM ({TEAM_STANDINGS_SQL})"
RANK_STANDINGS_SQL = f"SELECT team, win_rate, rank FROM ({TEAM_STANDINGS_SQL})"
EXTRACT_NAME_SCORE_SQL = """
SELECT game,
  regexp_extract(parts[1], '[\\x{4E00}-\\x{9FFF}]+', 0) AS one, regexp_extract(parts[1], '[0-9]+', 0) AS score1,
  regexp_extract(parts[2], '[\\x{4E00}-\\x{9FFF}]+', 0) AS two, regexp_extract(parts[2], '[0-9]+', 0) AS score2
FROM (SELECT game, string_split(replace(game, '76人', '七六人'), '-') AS parts FROM games)
"""


def home_advantage_by_season(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per season: home and away wins and losses, ties, and the home win rate."""
    return G.home_advantage_by_season(_games(spark, tables_dir))


HOME_ADVANTAGE_BY_SEASON_SQL = """
SELECT CAST(CASE WHEN month(time) >= 7 THEN year(time) ELSE year(time) - 1 END AS INTEGER)::VARCHAR || '-' ||
       lpad(((CASE WHEN month(time) >= 7 THEN year(time) ELSE year(time) - 1 END + 1) % 100)::VARCHAR, 2, '0') AS season,
       CAST(count_if(hosts = '主' AND result = '胜') AS BIGINT) AS home_wins,
       CAST(count_if(hosts = '主' AND result = '负') AS BIGINT) AS home_losses,
       CAST(count_if(hosts = '客' AND result = '胜') AS BIGINT) AS away_wins,
       CAST(count_if(hosts = '客' AND result = '负') AS BIGINT) AS away_losses,
       CAST(count_if(result = '平') AS BIGINT) AS ties,
       CASE WHEN count_if(hosts = '主' AND result IN ('胜', '负')) = 0 THEN NULL
            ELSE count_if(hosts = '主' AND result = '胜') / count_if(hosts = '主' AND result IN ('胜', '负')) END
         AS home_win_rate
FROM games WHERE time IS NOT NULL AND hosts IS NOT NULL AND result IS NOT NULL GROUP BY 1
"""


def standings_from_database(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None,
                            start: str = G.DEFAULT_START, end: str = G.DEFAULT_END) -> DataFrame:
    """Season-range standings of the games in a database table; only rows in range leave the database."""
    return reported_standings(games_in_range_from_database(spark, url, table, properties, start=start, end=end), start, end)


def games_in_range_from_database(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None,
                                 slice_column: str = "EPOCH_S", start: str = G.DEFAULT_START,
                                 end: str = G.DEFAULT_END, zone: str = "+08:00", slices: int = 2) -> DataFrame:
    """Game rows strictly inside the range, read from a database table in parallel slices.

    The slices split ``slice_column`` (epoch seconds of the game time) between the range's ends;
    like all JDBC bounds they only place the slices, so the range itself is a filter on ``time``,
    which Spark sends to the database.  Column names are returned in lower case.
    """
    import datetime as dt

    from lathe.sources.jdbc import read_jdbc

    def epoch(text: str) -> int:
        sign = -1 if zone.startswith("-") else 1
        hours, minutes = (int(x) for x in zone[1:].split(":"))
        offset = dt.timedelta(hours=hours, minutes=minutes) * sign
        return int((dt.datetime.fromisoformat(text) - offset).replace(tzinfo=dt.timezone.utc).timestamp())

    raw = read_jdbc(spark, url, table, {**(properties or {}), "preferTimestampNTZ": "true"},
                    partition_column=slice_column, lower_bound=epoch(start), upper_bound=epoch(end),
                    num_partitions=slices)
    games = raw.toDF(*[c.lower() for c in raw.columns]).select("name", "time", "result", "hosts", "game")
    return G.filter_time_range(games, start, end)


def schedule_adjusted_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per season and team: mean score margin, and the rating that corrects it for the opponents met."""
    from lathe.operators.ratings import schedule_adjusted_ratings as ratings

    return ratings(_games(spark, tables_dir))


def rolling_win_rate(spark: SparkSession, tables_dir: str, n: int = 10, form_table: str | None = None) -> DataFrame:
    """Per team and game, the win rate over its last ``n`` games; each team's latest row goes to a form table."""
    from lathe.operators.form import latest_form
    from lathe.operators.form import rolling_win_rate as rolling
    from lathe.session import new_table_name, new_work_dir, stored
    from lathe.sources.catalog import save_table

    rows = stored(rolling(_games(spark, tables_dir), n), "rolling-win-rate")
    save_table(latest_form(rows), form_table or new_table_name("team_form"), path=None if form_table else new_work_dir(spark, "team-form"))
    return rows


_DECIDED_SQL = """
SELECT time, game, regexp_extract(p[1], '[\\x{4E00}-\\x{9FFF}]+', 0) AS one, regexp_extract(p[2], '[\\x{4E00}-\\x{9FFF}]+', 0) AS two,
       TRY_CAST(regexp_extract(p[1], '[0-9]+', 0) AS BIGINT) AS a, TRY_CAST(regexp_extract(p[2], '[0-9]+', 0) AS BIGINT) AS b
FROM (SELECT DISTINCT time, game, string_split(replace(game, '76人', '七六人'), '-') AS p FROM games WHERE time IS NOT NULL)
"""
ROLLING_WIN_RATE_SQL = f"""
WITH d AS (SELECT * FROM ({_DECIDED_SQL}) WHERE one <> '' AND two <> '' AND one <> two AND a <> b),
s AS (SELECT one AS team, time, game, a > b AS won FROM d UNION ALL SELECT two, time, game, b > a FROM d)
SELECT team, time, game, count(*) OVER w AS games, CAST(count_if(won) OVER w AS BIGINT) AS wins,
       (count_if(won) OVER w) / (count(*) OVER w) AS win_rate
FROM s WINDOW w AS (PARTITION BY team ORDER BY time, game ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)
"""


def standouts_and_win_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each team's number of standout players beside its record in the season range; a team needs either."""
    from pyspark.sql import functions as F

    from lathe.functions.games import normalize_aliases
    from lathe.operators import players as P

    players = read_table(spark, tables_dir, "players").where("team is not null and player is not null")
    counts = P.team_player_counts(P.priority_union(P.standout_candidates(players.withColumn("team", normalize_aliases("team")))))
    record = team_standings(spark, tables_dir).select("team", "wins", "games", "win_rate")
    none = F.lit(0).cast("long")
    return counts.join(record, "team", "full").select(
        "team", *(F.coalesce(c, none).alias(c) for c in ("players", "wins", "games")), "win_rate")
