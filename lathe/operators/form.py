"""Values compared with those just before them: a team's recent form, and the drift of slot features between runs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lathe.operators.games import canonical_games
from lathe.operators.sequence import with_rows_before

#: Seconds of run times that one task puts in order.
MONTH = 30 * 86_400
DRIFTS = {"average_change": "average_value", "min_change": "min_value", "max_change": "max_value", "rms_change": "root_mean_square"}


def rolling_win_rate(games: DataFrame, n: int = 10, aliases: Mapping[str, str] | None = None) -> DataFrame:
    """Per team and game, wins and win rate over that game and up to ``n - 1`` before it.

    A game counts once however many rows it has; ties and games of a team against itself are left out.  Games of equal time
    follow each other by their text; seasons do not interrupt them.
    """
    decided = canonical_games(games.select("time", "game"), aliases).where("score1 != score2 and one != two")
    sides = F.array(F.struct(F.col("one").alias("team"), (F.col("score1") > F.col("score2")).alias("won")),
                    F.struct(F.col("two").alias("team"), (F.col("score2") > F.col("score1")).alias("won")))
    rows = decided.select("time", "game", F.inline(sides)).withColumn("month", F.year("time") * 12 + F.month("time"))
    if n > 1:
        rows = with_rows_before(rows, ["team"], "month", ["time", "game"], n - 1)
    else:
        rows = rows.withColumn("is_before", F.lit(False))
    last = Window.partitionBy("team", "month").orderBy("time", "game").rowsBetween(1 - n, 0)
    return (rows.withColumn("games", F.count("*").over(last)).withColumn("wins", F.count_if("won").over(last))
            .where("not is_before").select("team", "time", "game", "games", "wins", (F.col("wins") / F.col("games")).alias("win_rate")))


def latest_form(rolling: DataFrame) -> DataFrame:
    """Each team's latest row of ``rolling_win_rate``."""
    rest = [c for c in rolling.columns if c != "team"]
    return rolling.groupBy("team").agg(F.max(F.struct(*rest)).alias("latest")).select("team", "latest.*")


def slot_feature_drift(runs: DataFrame) -> DataFrame:
    """Per time slot, the change of each feature from the slot's previous run, by ``run_at`` and then ``run_id``.

    Copies of a run's row count once.  A change is null when either value is; a slot's first run has no row.
    """
    rows = runs.select("time_slot", "run_id", "run_at", *DRIFTS.values()).distinct().withColumn("month", F.floor(F.unix_seconds("run_at") / MONTH))
    order = Window.partitionBy("time_slot", "month").orderBy("run_at", "run_id")
    previous = F.lag(F.struct("run_id", *DRIFTS.values())).over(order)
    return (with_rows_before(rows, ["time_slot"], "month", ["run_at", "run_id"], 1).withColumn("previous", previous)
            .where("not is_before and previous is not null")
            .select("time_slot", "run_id", "run_at", F.col("previous.run_id").alias("previous_run_id"),
                    *((F.col(c) - F.col(f"previous.{c}")).alias(name) for name, c in DRIFTS.items())))
