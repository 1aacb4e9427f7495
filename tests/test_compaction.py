"""Merging small files: same rows, fewer files, and nothing lost when a run stops midway."""

from __future__ import annotations

import pytest
from pyspark.sql import SparkSession

from lathe.session import new_table_name
from lathe.sources.compaction import compact_partitions, table_files
from tests.conftest import rows_of


@pytest.fixture
def table(spark, tmp_path):
    """Three days: many small files, two, and a single one; some rows repeat."""
    name = new_table_name("small_files")
    for k in range(6):
        rows = [(f"{k}", f"{n % 40}", day) for day, files in (("d1", 6), ("d2", 2), ("d3", 1)) if k < files for n in range(60)]
        (spark.createDataFrame(rows, "id string, value string, day string").coalesce(1)
         .write.mode("append").partitionBy("day").option("path", str(tmp_path / "t")).saveAsTable(name))
    return name


def _files(spark, table):
    return {r.day: r["count"] for r in table_files(spark, table).groupBy("day").count().collect()}


def test_rows_stay_and_files_merge(spark, table):
    before = rows_of(spark.table(table))
    assert _files(spark, table) == {"d1": 6, "d2": 2, "d3": 1}
    assert compact_partitions(spark, table) == 2
    assert _files(spark, table) == {"d1": 1, "d2": 1, "d3": 1} and rows_of(spark.table(table)) == before
    assert compact_partitions(spark, table) == 0
    # Later appends join the merged files.
    spark.createDataFrame([("new", "1", "d1")], "id string, value string, day string").write.insertInto(table)
    assert spark.table(table).count() == len(before) + 1
    assert compact_partitions(spark, table) == 1 and _files(spark, table)["d1"] == 1


def test_files_near_the_target_size(spark, table):
    size = max(r["size"] for r in table_files(spark, table).collect())
    before = rows_of(spark.table(table))
    compact_partitions(spark, table, target_bytes=int(2.5 * size))
    assert _files(spark, table)["d1"] in (2, 3) and rows_of(spark.table(table)) == before


def test_stopped_run_is_finished_by_the_next(spark, table, monkeypatch):
    before, sql = rows_of(spark.table(table)), SparkSession.sql

    def stop_at_second(self, text, *args, **kw):
        if "SET LOCATION" in text and "d2" in text:
            raise KeyboardInterrupt
        return sql(self, text, *args, **kw)

    monkeypatch.setattr(SparkSession, "sql", stop_at_second)
    with pytest.raises(KeyboardInterrupt):
        compact_partitions(spark, table)
    monkeypatch.undo()
    spark.catalog.refreshTable(table)
    assert rows_of(spark.table(table)) == before
    compact_partitions(spark, table)
    assert _files(spark, table) == {"d1": 1, "d2": 1, "d3": 1} and rows_of(spark.table(table)) == before
