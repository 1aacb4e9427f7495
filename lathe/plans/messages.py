"""Jobs over dumps of the signal topics: decoding, quarantine and stream-completeness checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lathe.operators import messages as M
from lathe.sources.tables import read_table

# DuckDB: distinct messages with their value split on tab, and the line validity rule.
SPLIT_MESSAGES_SQL = """
m AS (SELECT DISTINCT topic, "partition", "offset", ts_ms, value FROM signal_messages),
s AS (SELECT *, string_split(value, chr(9)) AS f FROM m)"""

WELL_FORMED_LINE_SQL = (
    "value IS NOT NULL AND len(f) >= 2 AND regexp_full_match(f[1], '([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') "
    "AND length(f[1]) >= 4 AND regexp_full_match(substr(f[1], 4, 1), '[0-9]') "
    "AND regexp_full_match(f[2], '[+-]?([0-9]+(\\.[0-9]+)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')"
)

DEDUPE_MESSAGES_SQL = 'SELECT DISTINCT topic, "partition", "offset", ts_ms, value FROM signal_messages'

DECODE_READINGS_SQL = f"""WITH {SPLIT_MESSAGES_SQL},
d AS (SELECT topic, "partition", "offset", ts_ms, substr(f[1], 4, 1) AS id, f[1] AS date, f[2] AS reading
      FROM s WHERE {WELL_FORMED_LINE_SQL})
SELECT topic, "partition", "offset", id, date, reading AS value FROM d
"""

QUARANTINE_MESSAGES_SQL = f"""WITH {SPLIT_MESSAGES_SQL}
SELECT topic, "partition", "offset", reason FROM (
  SELECT topic, "partition", "offset",
    CASE WHEN value IS NULL THEN 'null'
         WHEN len(f) < 2 OR f[2] = '' THEN 'no_reading'
         WHEN NOT (regexp_full_match(f[1], '([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') AND length(f[1]) >= 4
                   AND regexp_full_match(substr(f[1], 4, 1), '[0-9]')) THEN 'bad_token'
         WHEN NOT regexp_full_match(f[2], '[+-]?([0-9]+(\\.[0-9]+)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') THEN 'bad_reading'
    END AS reason
  FROM s) WHERE reason IS NOT NULL
"""

RETRIED_MESSAGES_SQL = f"""WITH {SPLIT_MESSAGES_SQL},
l AS (SELECT *, lag("offset") OVER w AS previous_offset, lag(value) OVER w AS previous_value
      FROM m WINDOW w AS (PARTITION BY topic, "partition" ORDER BY "offset"))
SELECT topic, "partition", "offset", previous_offset, value FROM l
WHERE value IS NOT NULL AND value = previous_value
"""

LATE_MESSAGES_SQL = f"""WITH {SPLIT_MESSAGES_SQL},
l AS (SELECT *, max(ts_ms) OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
      FROM m)
SELECT topic, "partition", "offset", ts_ms, prior - ts_ms AS lateness_ms FROM l WHERE ts_ms < prior
"""

PARTITION_OFFSET_SUMMARY_SQL = f"""WITH {SPLIT_MESSAGES_SQL}
SELECT topic, "partition", count(*) AS messages, min("offset") AS min_offset, max("offset") AS max_offset,
       max("offset") - min("offset") + 1 - count(*) AS missing, min(ts_ms) AS min_ts_ms, max(ts_ms) AS max_ts_ms,
       CAST(count_if(value IS NULL) AS BIGINT) AS null_values
FROM m GROUP BY topic, "partition"
"""

FORMAT_EPOCH_MILLIS_SQL = """
SELECT topic, "partition", "offset", ts_ms,
       strftime(make_timestamp(ts_ms * 1000) + INTERVAL 8 HOUR, '%Y-%m-%d %H:%M:%S') AS ts_text
FROM signal_messages
"""

TOPIC_SLOT_FEATURES_SQL = f"""WITH {SPLIT_MESSAGES_SQL},
r AS (SELECT topic, CAST(substr(f[1], 4, 1) AS FLOAT) AS time_slot, CAST(f[2] AS DOUBLE) AS v
      FROM s WHERE {WELL_FORMED_LINE_SQL})
SELECT topic, time_slot, sum(v) / count(*) AS average_value, min(v) AS min_value, max(v) AS max_value,
       sqrt(sum(v * v) / count(*)) AS root_mean_square, count(*) AS messages
FROM r GROUP BY topic, time_slot
"""

MESSAGE_COUNTS_PER_HOUR_SQL = f"""WITH {SPLIT_MESSAGES_SQL}
SELECT topic, make_timestamp((ts_ms // 3600000) * 3600000 * 1000) + INTERVAL 8 HOUR AS hour_start,
       count(*) AS messages, CAST(count_if(value IS NULL OR len(f) < 2) AS BIGINT) AS malformed
FROM s GROUP BY 1, 2
"""


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "signal_messages")


def dedupe_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Signal messages with each topic, partition and offset once."""
    return M.dedupe_messages(_messages(spark, tables_dir))


def decode_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Well-formed signal messages decoded into slot, token and reading text."""
    return M.decode_messages(_messages(spark, tables_dir), dedupe=True)


def quarantine_bad_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Signal messages that do not decode, with the first reason."""
    return M.quarantine_messages(_messages(spark, tables_dir), dedupe=True)


def retried_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages repeating the value of the previous message of their partition (producer retries)."""
    return M.retried_messages(_messages(spark, tables_dir))


def late_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages stamped earlier than an earlier-offset message of their partition, and by how much."""
    return M.late_messages(_messages(spark, tables_dir))


def partition_offset_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition: messages, offset range, missing offsets, stamp range, null values."""
    return M.partition_offset_summary(_messages(spark, tables_dir))


def format_epoch_millis(spark: SparkSession, tables_dir: str, zone: str = "Asia/Shanghai",
                        pattern: str = "yyyy-MM-dd HH:mm:ss") -> DataFrame:
    """Message stamps as wall-clock text in a time zone (default Asia/Shanghai)."""
    return M.format_message_times(_messages(spark, tables_dir), zone, pattern)


def topic_slot_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic and slot: reading features and message count, each message once."""
    return M.topic_slot_features(_messages(spark, tables_dir))


def parse_timestamps(spark: SparkSession, tables_dir: str, zone: str = "Asia/Shanghai",
                     pattern: str = "yyyy-MM-dd HH:mm:ss") -> DataFrame:
    """Message stamps rendered as wall-clock text, parsed back strictly with the same pattern.

    ``parsed_at`` is the wall clock (``TIMESTAMP_NTZ``); ``epoch_s`` reads it in ``zone`` again,
    which gives the stamp's whole second.
    """
    from pyspark.sql import functions as F

    from lathe.functions.times import format_epoch_millis, parse_wall_clock, wall_clock_to_epoch_seconds

    text = _messages(spark, tables_dir).select(
        "topic", "partition", "offset", format_epoch_millis("ts_ms", zone, pattern).alias("ts_text"))
    parsed = text.withColumn("parsed_at", parse_wall_clock("ts_text", pattern))
    return parsed.withColumn("epoch_s", wall_clock_to_epoch_seconds(F.col("parsed_at"), zone))


PARSE_TIMESTAMPS_SQL = """
SELECT topic, "partition", "offset",
       strftime(make_timestamp(ts_ms * 1000) + INTERVAL 8 HOUR, '%Y-%m-%d %H:%M:%S') AS ts_text,
       date_trunc('second', make_timestamp(ts_ms * 1000) + INTERVAL 8 HOUR) AS parsed_at,
       CAST(floor(ts_ms / 1000) AS BIGINT) AS epoch_s
FROM signal_messages
"""


def sink_table(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
               table: str | None = None) -> DataFrame:
    """Decoded readings of the message dump saved as a new catalog table, read back."""
    from lathe.session import new_table_name, new_work_dir
    from lathe.sources import catalog

    d = work_dir or new_work_dir(spark, "decoded-table")
    table = table or new_table_name("decoded_readings")
    catalog.save_table(M.decode_messages(_messages(spark, tables_dir), dedupe=True), table, path=d)
    return spark.table(table)


SINK_TABLE_SQL = DECODE_READINGS_SQL


def publish_messages(spark: SparkSession, tables_dir: str, topic: str = "spindle-raw", fmt: str = "kafka",
                     options: dict[str, str] | None = None, path: str | None = None) -> DataFrame:
    """Publish the value of every message of ``topic`` (each message once), without a key."""
    from pyspark.sql import functions as F

    from lathe.sources.messages import publish

    msgs = M.dedupe_messages(_messages(spark, tables_dir).filter(F.col("topic") == topic), ["value"])
    publish(msgs, topic, fmt=fmt, options=options, path=path)
    return msgs.select("value")
