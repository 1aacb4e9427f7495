"""Exactly-once appends of a stream to a partitioned catalog table of plain files.

Spark's own file sink keeps a log of its files, and readers of its folder see nothing else: neither folders that other jobs
wrote nor merged files.  Here each micro-batch is first written whole to a hidden folder of its own, and its files are then
moved one by one to where the catalog keeps their partitions.  A batch that is run again after a stop finds the files already
written and moves those that are left, so no row is lost or repeated.
"""

from __future__ import annotations

from collections.abc import Mapping
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lathe.sources.catalog import partition_location
from lathe.sources.ledger import written_once

BATCHES = ".batches"
NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"


def create_partitioned_table(spark: SparkSession, rows: DataFrame, table: str, path: str, by: str) -> None:
    """Create ``table`` with the columns of ``rows``, partitioned by ``by``, over the files at ``path``, unless it exists."""
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({columns}) USING parquet PARTITIONED BY (`{by}`) LOCATION '{path}'")


def move_file(fs, source, target) -> None:
    """Move one file; the storage must have a rename that happens as a whole."""
    if not fs.rename(source, target):
        raise OSError(f"could not move {source} to {target}")


def move_into_table(spark: SparkSession, folder: str, table: str, by: str) -> None:
    """Move the files under ``folder/<by>=<value>/`` to the partitions of ``table``, which are added where they are missing."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = path(folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    for day in fs.globStatus(path(f"{folder}/{by}=*")) or []:
        files = [f.getPath() for f in fs.listStatus(day.getPath())]
        if files:
            value = unquote(day.getPath().getName().split("=", 1)[1])
            target = partition_location(spark, table, by, None if value == NULL_FOLDER else value)
            fs.mkdirs(path(target))
            for file in files:
                move_file(fs, file, path(target, file.getName()))


def start_partitioned_append(rows: DataFrame, table: str, path: str, by: str, checkpoint: str, trigger: Mapping) -> StreamingQuery:
    """Append the streaming ``rows`` to ``table``, partitioned by the text column ``by``, with its files under ``path``."""
    create_partitioned_table(rows.sparkSession, rows, table, path, by)
    done: list[str] = []

    def append(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # The batches before this one are committed, so they cannot run again and their emptied folders may go.
        while done:
            old = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(done.pop())
            old.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(old, True)
        written: list[str] = []

        def write(attempt: str) -> None:
            batch.write.partitionBy(by).parquet(attempt)
            written.append(attempt)

        attempt = written_once(spark, f"{path}/{BATCHES}/{batch_id}", write)
        if not written:  # the stream's state still has to see the batch
            batch.write.format("noop").mode("overwrite").save()
        move_into_table(spark, attempt, table, by)
        spark.catalog.refreshTable(table)
        done.extend(written)

    return rows.writeStream.foreachBatch(append).option("checkpointLocation", checkpoint).trigger(**dict(trigger)).start()
