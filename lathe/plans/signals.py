"""Jobs over the readings warehouse table and the feature archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lathe.functions.validate import is_well_formed_reading_row
from lathe.operators import readings as R
from lathe.session import stored
from lathe.sources.tables import read_table

# DuckDB statement of a well-formed readings row; shared by the DuckDB statements below.
WELL_FORMED_READING_SQL = (
    "regexp_full_match(id, '[0-9]') AND regexp_full_match(date, '([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') "
    "AND regexp_full_match(value, '[+-]?([0-9]+(\\.[0-9]+)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')"
)

SLOT_FEATURES_SQL = f"""
SELECT CAST(id AS FLOAT) AS time_slot,
       sum(CAST(value AS DOUBLE)) / count(*) AS average_value,
       min(CAST(value AS DOUBLE)) AS min_value,
       max(CAST(value AS DOUBLE)) AS max_value,
       sqrt(sum(CAST(value AS DOUBLE) * CAST(value AS DOUBLE)) / count(*)) AS root_mean_square
FROM readings WHERE {WELL_FORMED_READING_SQL}
GROUP BY 1
"""

CAST_READINGS_SQL = f"""
SELECT CAST(id AS FLOAT) AS time_slot, CAST(date AS DOUBLE) AS date, CAST(value AS DOUBLE) AS value
FROM readings WHERE {WELL_FORMED_READING_SQL}
"""

FILTER_SLOT_SQL = f"""
SELECT CAST(id AS FLOAT) AS time_slot, CAST(date AS DOUBLE) AS date, CAST(value AS DOUBLE) AS value
FROM readings WHERE {WELL_FORMED_READING_SQL} AND CAST(id AS DOUBLE) = 8
"""

DISTINCT_SLOTS_SQL = f"""
SELECT CAST(id AS FLOAT) AS time_slot, count(*) AS rows
FROM readings WHERE {WELL_FORMED_READING_SQL} GROUP BY 1
"""

QUARANTINE_READINGS_SQL = """
SELECT id, date, value, reason FROM (
  SELECT id, date, value,
    CASE WHEN NOT coalesce(regexp_full_match(id, '[0-9]'), false) THEN 'bad_slot'
         WHEN NOT coalesce(regexp_full_match(date, '([0-9]+(\\.[0-9]*)?|\\.[0-9]+)'), false) THEN 'bad_token'
         WHEN value IS NULL THEN 'null_value'
         WHEN NOT regexp_full_match(value, '[+-]?([0-9]+(\\.[0-9]+)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') THEN 'bad_value'
    END AS reason
  FROM readings) WHERE reason IS NOT NULL
"""

DEDUPE_FEATURE_ARCHIVE_SQL = """
SELECT DISTINCT time_slot, average_value, min_value, max_value, root_mean_square FROM feature_archive
"""

MERGE_SLOT_FEATURES_SQL = f"""
WITH fresh AS ({SLOT_FEATURES_SQL})
SELECT * FROM fresh
UNION ALL
SELECT DISTINCT a.time_slot, a.average_value, a.min_value, a.max_value, a.root_mean_square
FROM feature_archive a WHERE a.time_slot NOT IN (SELECT time_slot FROM fresh)
"""


def _readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "readings").select("id", "date", "value")


def slot_features(spark: SparkSession, tables_dir: str, jdbc_url: str | None = None,
                  jdbc_table: str = "slot_features", jdbc_properties: dict[str, str] | None = None) -> DataFrame:
    """One feature row per time slot of the well-formed readings.

    With ``jdbc_url`` the rows are also appended to ``jdbc_table`` in that database and the number
    of malformed readings rows left out is logged (see ``export_slot_features``).
    """
    if jdbc_url:
        return export_slot_features(spark, tables_dir, jdbc_url, jdbc_table, jdbc_properties)[0]
    return R.readings_features(_readings(spark, tables_dir))


def table_slot_features(spark: SparkSession, table: str) -> DataFrame:
    """Per-slot features of a catalog table of readings, such as an ingest job fills."""
    return R.readings_features(spark.table(table).select("id", "date", "value"))


def observed_slot_features(spark: SparkSession, tables_dir: str):
    """Per-slot features plus an ``Observation`` counting the malformed rows left out.

    The count is filled in by the same scan that computes the features, when the result is
    written or collected.
    """
    from pyspark.sql import Observation

    obs = Observation("readings_quality")
    rows = _readings(spark, tables_dir).observe(
        obs, F.count_if(~is_well_formed_reading_row()).alias("malformed"), F.count(F.lit(1)).alias("rows"))
    return R.readings_features(rows), obs


def quarantine_bad_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings rows that do not convert, with the first reason."""
    return R.quarantine_readings(_readings(spark, tables_dir))


def cast_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed readings (float slot, double token, double reading) of the rows that convert."""
    return R.cast_readings(_readings(spark, tables_dir))


def distinct_slots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct time slots of the well-formed readings, with their row counts."""
    return R.distinct_slots(_readings(spark, tables_dir))


def filter_slot(spark: SparkSession, tables_dir: str, slot: float = 8) -> DataFrame:
    """Typed readings of one time slot (default 8)."""
    return R.filter_slot(_readings(spark, tables_dir), slot)


def approx_slot_percentiles(spark: SparkSession, tables_dir: str, accuracy: int = 1000) -> DataFrame:
    """Per slot: approximate median and 95th percentile of readings, and the exact count."""
    return R.slot_percentiles(R.cast_readings(_readings(spark, tables_dir)), accuracy)


def preview_table(spark: SparkSession, tables_dir: str, rows: int = 3) -> DataFrame:
    """Three rows of the readings table."""
    return R.preview(_readings(spark, tables_dir), rows)


def dedupe_feature_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature archive rows without exact repeats."""
    return R.dedupe_features(read_table(spark, tables_dir, "feature_archive"))


def merge_slot_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The archive after upserting fresh per-slot features (as a DataFrame; no table is written)."""
    fresh = stored(R.readings_features(_readings(spark, tables_dir)), "slot-features")
    return R.merge_features(read_table(spark, tables_dir, "feature_archive"), fresh)


def merge_into_archive(spark: SparkSession, readings: DataFrame, archive_table: str, versions_root: str) -> DataFrame:
    """Upsert fresh per-slot features into catalog table ``archive_table``, atomically.

    The merged rows are written to a new version folder under ``versions_root``; the table is then
    pointed at it in one catalog operation, so readers see the old or the new contents, never a
    mix.  Rerunning on the same inputs writes the same contents again.
    """
    import uuid

    merged = R.merge_features(spark.table(archive_table), stored(R.readings_features(readings), "slot-features"))
    target = f"{versions_root.rstrip('/')}/v-{uuid.uuid4().hex[:12]}"
    merged.write.parquet(target)
    spark.sql(f"ALTER TABLE {archive_table} SET LOCATION '{target}'")
    spark.catalog.refreshTable(archive_table)
    return spark.table(archive_table)


def export_slot_features(spark: SparkSession, tables_dir: str, url: str, table: str,
                         properties: dict[str, str] | None = None) -> tuple[DataFrame, int]:
    """Append per-slot features to a database table (created when absent); never overwrites.

    Returns the feature rows and the number of malformed readings rows left out, counted by the
    same scan that computed the features.
    """
    from lathe.sources.jdbc import append_jdbc

    import logging

    features, obs = observed_slot_features(spark, tables_dir)
    append_jdbc(features, url, table, properties)
    malformed = int(obs.get["malformed"])
    logging.getLogger("lathe").warning("slot features: %d of %d readings rows left out as malformed",
                                    malformed, int(obs.get["rows"]))
    return features, malformed


def scan_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The readings table's three text columns, as the feature job selects them."""
    return _readings(spark, tables_dir)


def _one_feature(spark: SparkSession, tables_dir: str, column: str) -> DataFrame:
    return _features(spark, tables_dir).select("time_slot", column)


def _features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.readings_features(_readings(spark, tables_dir))


def slot_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean reading per slot (sum / count) of the well-formed rows."""
    return _one_feature(spark, tables_dir, "average_value")


def slot_min(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Smallest reading per slot."""
    return _one_feature(spark, tables_dir, "min_value")


def slot_max(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Largest reading per slot."""
    return _one_feature(spark, tables_dir, "max_value")


def slot_rms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Root mean square per slot: square root of the mean of squares, not centred."""
    return _one_feature(spark, tables_dir, "root_mean_square")


def sink_partition(spark: SparkSession, tables_dir: str, partition: str = "2015-04-03",
                   work_dir: str | None = None, table: str | None = None) -> DataFrame:
    """Append the readings rows (``id, value``) to one static ``date`` partition of a catalog table.

    The table (``id string, value string`` partitioned by ``date string``) is created at
    ``work_dir`` when absent; partition folders written there directly are registered afterwards.
    """
    from lathe.session import new_table_name, new_work_dir
    from lathe.sources import catalog

    d = work_dir or new_work_dir(spark, "readings-by-date")
    table = table or new_table_name("readings_by_date")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} (id STRING, value STRING, date STRING) "
              f"USING parquet PARTITIONED BY (date) LOCATION '{d}'")
    catalog.insert_into_partition(spark, _readings(spark, tables_dir).select("id", "value"), table,
                                  {"date": partition})
    catalog.register_partitions(spark, table)
    return spark.table(table)


SCAN_TABLE_SQL = "SELECT id, date, value FROM readings"
SLOT_MEAN_SQL = f"SELECT time_slot, average_value FROM ({SLOT_FEATURES_SQL})"
SLOT_MIN_SQL = f"SELECT time_slot, min_value FROM ({SLOT_FEATURES_SQL})"
SLOT_MAX_SQL = f"SELECT time_slot, max_value FROM ({SLOT_FEATURES_SQL})"
SLOT_RMS_SQL = f"SELECT time_slot, root_mean_square FROM ({SLOT_FEATURES_SQL})"
SINK_PARTITION_SQL = "SELECT id, value, '2015-04-03' AS date FROM readings"


def tool_life_features(spark: SparkSession, tables_dir: str, topic: str = "spindle-raw") -> DataFrame:
    """Features of one topic's readings over each tool's life, from one tool change in the text messages to the next."""
    from lathe.operators.tool_life import tool_life_features as lives

    signals = read_table(spark, tables_dir, "signal_messages").where(F.col("topic") == topic)
    return lives(signals, read_table(spark, tables_dir, "text_messages"))


def features_to_date(spark: SparkSession, tables_dir: str, topic: str = "spindle-raw", summaries: str | None = None) -> DataFrame:
    """Per day and slot, features of one topic's readings up to that day, from daily summaries kept under ``summaries``.

    Days that are stored there already are not computed again.
    """
    from lathe.operators import to_date
    from lathe.session import new_work_dir

    path = summaries or new_work_dir(spark, "daily-summaries")
    to_date.add_days(read_table(spark, tables_dir, "signal_messages").where(F.col("topic") == topic), path)
    return to_date.features_to_date(to_date.stored_summaries(spark, path))


_TOPIC_READINGS_SQL = """
SELECT DISTINCT topic, "partition", "offset", ts_ms, f[1] AS token, CAST(f[2] AS DOUBLE) AS value
FROM (SELECT *, string_split(value, chr(9)) AS f FROM signal_messages WHERE topic = 'spindle-raw')
WHERE len(f) >= 2 AND regexp_full_match(f[1], '([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') AND regexp_full_match(substr(f[1], 4, 1), '[0-9]')
  AND regexp_full_match(f[2], '[+-]?([0-9]+(\\.[0-9]+)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
"""
TOOL_LIFE_FEATURES_SQL = f"""
WITH c AS (SELECT ts_ms AS started_ms, lead(ts_ms) OVER (ORDER BY ts_ms) AS ended_ms, row_number() OVER (ORDER BY ts_ms) AS life
           FROM (SELECT DISTINCT ts_ms FROM text_messages WHERE contains(value, '换刀'))),
lives AS (SELECT * FROM c UNION ALL SELECT NULL, (SELECT min(started_ms) FROM c), 0)
SELECT life, started_ms, ended_ms, count(*) AS readings, avg(value) AS average_value, min(value) AS min_value,
       max(value) AS max_value, sqrt(avg(value * value)) AS root_mean_square
FROM ({_TOPIC_READINGS_SQL}) r JOIN lives ON r.ts_ms >= coalesce(started_ms, r.ts_ms) AND r.ts_ms < coalesce(ended_ms, r.ts_ms + 1)
GROUP BY life, started_ms, ended_ms
"""


def slot_feature_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per time slot, the change of each feature from one archived run to the next."""
    from lathe.operators.form import slot_feature_drift as drift

    return drift(read_table(spark, tables_dir, "feature_runs"))


SLOT_FEATURE_DRIFT_SQL = """
SELECT time_slot, run_id, run_at, previous_run_id, average_change, min_change, max_change, rms_change FROM (
  SELECT time_slot, run_id, run_at, lag(run_id) OVER w AS previous_run_id,
         average_value - lag(average_value) OVER w AS average_change, min_value - lag(min_value) OVER w AS min_change,
         max_value - lag(max_value) OVER w AS max_change, root_mean_square - lag(root_mean_square) OVER w AS rms_change
  FROM (SELECT DISTINCT * FROM feature_runs) WINDOW w AS (PARTITION BY time_slot ORDER BY run_at, run_id))
WHERE previous_run_id IS NOT NULL
"""
