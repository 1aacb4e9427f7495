"""Intermediate tables in the shared folder, so that later steps survive lost executors."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lathe.session import new_work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet under ``spark.checkpoint.dir`` and read back.

    The read-back frame has no lineage to ``df``; a lost executor costs a re-read, not a rerun.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
