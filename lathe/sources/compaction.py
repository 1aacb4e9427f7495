"""Merging the small files of a partitioned catalog table.

Frequent appends leave each partition in many small files.  Whole files are packed into bins near a target size, each bin is
written as one file in a new folder, and the partition is then pointed at that folder in one catalog operation.  Readers see
the old files or the new ones, never both.  A run that stops midway leaves some partitions merged and the others as they
were; the next run merges the rest.  Old files stay where they are, for readers that still use them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lathe.session import new_table_name, stored
from lathe.sources.catalog import table_location

TARGET_BYTES = 128 << 20


def partition_columns(spark: SparkSession, table: str) -> list[str]:
    return [c.name for c in spark.catalog.listColumns(table) if c.isPartition]


def table_files(spark: SparkSession, table: str) -> DataFrame:
    """Partition values, ``file``, ``size`` and ``rows`` of every file that holds rows of ``table``."""
    keys = [*partition_columns(spark, table), F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("size")]
    return spark.table(table).select(*keys).groupBy(*partition_columns(spark, table), "file", "size").agg(F.count("*").alias("rows"))


def packed_files(files: DataFrame, keys: list[str], target_bytes: int) -> DataFrame:
    """``files`` of the partitions worth merging, with the ``bin`` that each file goes to.

    A partition is merged when two or more of its files are below half the target.  Files are taken in order of size, and
    a bin is full once it has reached the target, so no partition gets more files than it has.
    """
    whole = Window.partitionBy(*keys)
    before = whole.orderBy("size", "file").rowsBetween(Window.unboundedPreceding, -1)
    small = F.count_if(F.col("size") < target_bytes / 2).over(whole)
    start = F.coalesce(F.sum("size").over(before), F.lit(0))
    return files.select("*", small.alias("small"), F.floor(start / target_bytes).alias("bin")).where("small > 1").drop("small")


def compact_partitions(spark: SparkSession, table: str, target_bytes: int = TARGET_BYTES, folder: str | None = None) -> int:
    """Merge the small files of ``table``; returns the number of partitions merged.

    The merged files go to ``folder``, which must not exist yet; by default it is a new one beside the table's own.  Run it on partitions that no job is appending to: rows that arrive during the merge would stay in the old files.
    """
    keys = partition_columns(spark, table)
    packed = stored(packed_files(table_files(spark, table), keys, target_bytes), "packed-files")
    # Bins of all partitions are numbered through, one task and one file each.
    bins = packed.groupBy(*keys).agg((F.max("bin") + 1).alias("bins"), F.sum("rows").alias("rows"))
    first = F.sum("bins").over(Window.orderBy(*keys)) - F.col("bins")  # one row per partition
    bins = stored(bins.withColumn("first", first), "bins")
    total = bins.agg(F.sum("bins")).first()[0]
    if not total:
        return 0
    to = packed.join(bins, keys).select("file", (F.col("first") + F.col("bin")).cast("int").alias("_bin"))
    target = folder or new_table_name(f"{table_location(spark, table)}_merged")
    columns = spark.table(table).columns
    (spark.table(table).select(*columns, F.col("_metadata.file_path").alias("file")).join(to, "file").select(*columns, "_bin")
     .repartitionById(int(total), F.col("_bin")).drop("_bin").write.partitionBy(*keys).parquet(target))
    merged = spark.read.schema(spark.table(table).schema).parquet(target)
    folder_of = F.regexp_replace(F.col("_metadata.file_path"), "/[^/]*$", "")
    merged = merged.select(*keys, folder_of.alias("folder")).groupBy(*keys, "folder").agg(F.count("*").alias("rows"))
    found = merged.join(bins.withColumnRenamed("rows", "expected"), keys, "right").collect()  # one row per partition
    if any(r.rows != r.expected for r in found):
        raise RuntimeError(f"merged files of {table} do not hold the rows of the old ones; the table is unchanged")
    for r in found:
        spec = ", ".join(f"`{k}` = '{r[k]}'" for k in keys)
        spark.sql(f"ALTER TABLE {table} PARTITION ({spec}) SET LOCATION '{r.folder}'")
    spark.catalog.refreshTable(table)
    return len(found)
