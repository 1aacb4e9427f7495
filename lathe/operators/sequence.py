"""Consecutive sequence numbers over a global order, without a single-task window.

``row_number()`` over an unpartitioned window moves every row into one task.  Here rows are
range-partitioned on the ordering columns, each range counts its rows, a tiny per-range table gives
each range its starting number, and rows are numbered inside their own range.  Work per task is
bounded by the range size, and the only driver-side step is Spark's sampling of range bounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_global_offsets(df: DataFrame, order: list[str], weight: str, out: str = "start",
                        num_ranges: int | None = None) -> DataFrame:
    """Add ``out``: the sum of ``weight`` over all rows strictly before each row in ``order``.

    ``order`` must be a total order (no ties).  The range assignment is pinned with a reliable
    checkpoint so that the count and numbering passes see the same ranges.
    """
    from lathe.session import work_root

    spark = df.sparkSession
    work_root(spark)  # makes sure the checkpoint folder is known
    n = num_ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(n, *order)
        .withColumn("_range", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    totals = ranged.groupBy("_range").agg(F.sum(weight).alias("_range_total"))
    wr = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    # One row per range: a bounded table, joined by broadcast.
    starts = totals.select("_range", F.coalesce(F.sum("_range_total").over(wr), F.lit(0)).alias("_range_start"))
    wi = (Window.partitionBy("_range").orderBy(*order)
          .rowsBetween(Window.unboundedPreceding, -1))
    inner = ranged.withColumn("_inner", F.coalesce(F.sum(weight).over(wi), F.lit(0)))
    return (
        inner.join(F.broadcast(starts), "_range")
        .withColumn(out, (F.col("_range_start") + F.col("_inner")).cast("long"))
        .drop("_range", "_range_start", "_inner")
    )


def with_rows_before(df: DataFrame, keys: list[str], block: str, order: list[str], n: int) -> DataFrame:
    """``df`` and, for every group of ``keys`` and ``block``, copies of the ``n`` rows before it, marked ``is_before``.

    A window function over the ``n`` rows before each row can then run per ``block`` instead of over a whole group of
    ``keys``, which may hold a large part of all rows.  ``block`` must rise with ``order``, a total order within ``keys``.
    """
    columns = df.columns
    last_first = Window.partitionBy(*keys, block).orderBy(*(F.desc(c) for c in order))
    ends = (df.withColumn("_n", F.row_number().over(last_first)).where(F.col("_n") <= n)
            .groupBy(*keys, block).agg(F.array_sort(F.collect_list(F.struct(*order, F.struct(*columns).alias("_row")))).alias("_end")))
    # Every block that exists has a row, so n blocks back are enough.
    earlier = Window.partitionBy(*keys).orderBy(block).rowsBetween(-n, -1)
    rows = F.flatten(F.collect_list("_end").over(earlier))
    before = (ends.select(F.col(block).alias("_block"), rows.alias("_rows"))
              .select("_block", F.explode(F.slice("_rows", F.greatest(F.lit(1), F.size("_rows") - n + 1), n)).alias("_e"))
              .select("_e._row.*", "_block").withColumn(block, F.col("_block")).drop("_block"))
    return df.withColumn("is_before", F.lit(False)).unionByName(before.withColumn("is_before", F.lit(True)))
