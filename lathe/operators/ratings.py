"""Team ratings by score margin, corrected for the strength of the opponents.

A team's rating is its mean score margin plus the mean rating of the opponents it met, one for each game.  Written for all
teams at once, this is a sparse linear system with one row per team and one entry per pair of teams that met.  Games are
read once and summed per pair.

A season of an ordinary league has few teams, and one task solves it.  A season with more teams than ``DIRECT_TEAMS`` is
solved by conjugate gradients: every round multiplies the matrix by a vector (a join and a sum over the pairs) and updates
one row per team, so no task needs a whole season.

Teams that are not linked by games, directly or through others, cannot be compared: the ratings of each linked group of a
season average zero.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lathe.functions.games import season_label
from lathe.operators.games import canonical_games
from lathe.operators.links import linked_groups
from lathe.session import stored

#: Seasons with up to this many teams are solved in one task each.
DIRECT_TEAMS = 1000
RATINGS = "season string, team string, games long, margin double, rating double"
#: Rounds end when every group's squared error has shrunk by this factor.
SHRUNK = 1e-22


def season_pairs(games: DataFrame, aliases: Mapping[str, str] | None = None, start_month: int = 7) -> DataFrame:
    """``season, team, opponent, games, margin``: games and summed score margin of every ordered pair that met.

    A game counts once however many rows it has; ties and games of a team against itself are left out.
    """
    decided = canonical_games(games.select("time", "game"), aliases).where("score1 != score2 and one != two")
    lead = F.col("score1") - F.col("score2")
    sides = F.array(F.struct(F.col("one").alias("team"), F.col("two").alias("opponent"), lead.alias("lead")),
                    F.struct(F.col("two").alias("team"), F.col("one").alias("opponent"), (-lead).alias("lead")))
    return (decided.select(season_label("time", start_month).alias("season"), F.inline(sides))
            .groupBy("season", "team", "opponent").agg(F.count("*").alias("games"), F.sum("lead").alias("margin")))


def solve_ratings(pairs: DataFrame) -> DataFrame:
    """``season, team, games, margin, rating`` from the pairs of ``season_pairs``."""

    def solve(pairs: pd.DataFrame) -> pd.DataFrame:
        """All ratings of one season.  The shortest of all solutions averages zero in every linked group."""
        teams, at = np.unique(pairs["team"].to_numpy(str), return_inverse=True)
        met = np.searchsorted(teams, pairs["opponent"].to_numpy(str))
        games, total = np.bincount(at, pairs["games"]), np.bincount(at, pairs["margin"])
        matrix = np.diag(games)
        matrix[at, met] -= pairs["games"]
        rating = np.linalg.lstsq(matrix, total, rcond=None)[0]
        return pd.DataFrame({"season": pairs["season"].iloc[0], "team": teams, "games": games.astype("int64"), "margin": total / games, "rating": rating})

    pairs = stored(pairs, "pairs")
    large = stored(pairs.select("season", "team").distinct().groupBy("season").count().where(F.col("count") > DIRECT_TEAMS).select("season"), "large_seasons")
    solved = pairs.join(large, "season", "left_anti").groupBy("season").applyInPandas(solve, RATINGS)
    return solved if large.isEmpty() else solved.unionByName(_solve_by_rounds(pairs.join(large, "season", "left_semi")))


def _solve_by_rounds(pairs: DataFrame) -> DataFrame:
    """Ratings by conjugate gradients, for seasons of any size."""
    pairs = stored(pairs, "pairs")
    node = lambda team: F.struct("season", F.col(team).alias("team"))
    groups = linked_groups(pairs.select(node("team").alias("a"), node("opponent").alias("b")))
    teams = pairs.groupBy("season", "team").agg(F.sum("games").alias("games"), F.sum("margin").alias("total"))
    teams = teams.join(groups.select("node.season", "node.team", "group"), ["season", "team"])
    # error: what the ratings so far leave unexplained, summed over games; way: the direction of the next step.
    error = F.col("total").cast("double")
    start = teams.groupBy("group").agg(F.sum(error * error / F.col("games")).alias("first"))
    state = teams.join(start, "group").select("season", "team", "group", "first", "games", "total", F.lit(0.0).alias("rating"),
                                              error.alias("error"), (error / F.col("games")).alias("way"))
    while True:
        met = state.select("season", F.col("team").alias("opponent"), F.col("way").alias("their_way"))
        pull = pairs.join(met, ["season", "opponent"]).groupBy("season", "team").agg(F.sum(F.col("games") * F.col("their_way")).alias("pull"))
        moved = stored(state.join(pull, ["season", "team"]).withColumn("bend", F.col("games") * F.col("way") - F.col("pull")), "ratings")
        each = {"size": F.col("error") * F.col("error"), "cross": F.col("error") * F.col("bend"), "square": F.col("bend") * F.col("bend")}
        sums = moved.groupBy("group").agg(*(F.sum(v / F.col("games")).alias(k) for k, v in each.items()),
                                          F.sum(F.col("way") * F.col("bend")).alias("curve"), F.first("first").alias("first"))
        if sums.where(F.col("size") > SHRUNK * F.col("first")).isEmpty():
            break
        step = F.coalesce(F.try_divide("size", "curve"), F.lit(0.0))
        left = F.greatest(F.lit(0.0), F.col("size") - 2 * step * F.col("cross") + step * step * F.col("square"))
        steps = sums.select("group", step.alias("step"), F.coalesce(F.try_divide(left, F.col("size")), F.lit(0.0)).alias("keep"))
        error = F.col("error") - F.col("step") * F.col("bend")
        state = moved.join(steps, "group").select(
            "season", "team", "group", "first", "games", "total", (F.col("rating") + F.col("step") * F.col("way")).alias("rating"),
            error.alias("error"), (error / F.col("games") + F.col("keep") * F.col("way")).alias("way"))
    middle = moved.groupBy("group").agg(F.avg("rating").alias("middle"))
    return moved.join(middle, "group").select("season", "team", "games", (F.col("total") / F.col("games")).alias("margin"),
                                              (F.col("rating") - F.col("middle")).alias("rating"))


def schedule_adjusted_ratings(games: DataFrame, aliases: Mapping[str, str] | None = None) -> DataFrame:
    """Per season and team: games, mean score margin and the rating corrected for the opponents met.

    Games need a time and a well-formed score; without any there are no rows.
    """
    return solve_ratings(season_pairs(games, aliases))
