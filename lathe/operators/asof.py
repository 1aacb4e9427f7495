"""As-of join: every row meets the latest event that is not after it.

Rows and events are dealt into ranges of time and put in order inside each range; what earlier ranges hold reaches a range
through a table with one row per range.  No task sees more than one range, however the rows crowd in time, as long as
rows of equal time are combined before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_latest_event(rows: DataFrame, events: DataFrame, time: str, span: int) -> DataFrame:
    """``rows`` with ``event_no``, the number of events up to their ``time``, and ``event_time``, the latest of them.

    ``events`` has the column ``time`` (long); equal times are one event.  An event at the very time of a row counts.
    Before the first event ``event_no`` is 0 and ``event_time`` null.  Rows and events without a time are left out.
    """
    marks = (rows.select(F.col(time).alias("_time"), F.struct(*rows.columns).alias("_row"))
             .unionByName(events.select(F.col(time).alias("_time")).distinct(), allowMissingColumns=True)
             .where("_time is not null").withColumn("_range", F.floor(F.col("_time") / span)))
    event_time = F.when(F.col("_row").isNull(), F.col("_time"))
    so_far = Window.partitionBy("_range").orderBy("_time", F.col("_row").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = (marks.groupBy("_range").agg(F.count(event_time).alias("n"), F.max(event_time).alias("last"))
              .select("_range", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_n"), F.max("last").over(earlier).alias("_last")))
    return (marks.withColumn("_seen", F.count(event_time).over(so_far)).withColumn("_latest", F.max(event_time).over(so_far))
            .where("_row is not null").join(before, "_range")
            .select("_row.*", (F.col("_n") + F.col("_seen")).alias("event_no"), F.coalesce("_latest", "_last").alias("event_time")))
