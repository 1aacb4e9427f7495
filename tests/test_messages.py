"""Message-dump jobs against DuckDB statements, plus the range-split window on tiny ranges."""

from __future__ import annotations

import pytest

from lathe.operators import messages as M
from lathe.plans import messages as J
from tests.conftest import duck_rows, rows_of

CASES = [
    (J.dedupe_messages, J.DEDUPE_MESSAGES_SQL),
    (J.decode_readings, J.DECODE_READINGS_SQL),
    (J.quarantine_bad_messages, J.QUARANTINE_MESSAGES_SQL),
    (J.retried_messages, J.RETRIED_MESSAGES_SQL),
    (J.late_messages, J.LATE_MESSAGES_SQL),
    (J.partition_offset_summary, J.PARTITION_OFFSET_SUMMARY_SQL),
    (J.format_epoch_millis, J.FORMAT_EPOCH_MILLIS_SQL),
    (J.topic_slot_features, J.TOPIC_SLOT_FEATURES_SQL),
    (J.parse_timestamps, J.PARSE_TIMESTAMPS_SQL),
    (J.sink_table, J.SINK_TABLE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_against_duckdb(spark, request, job, sql, folder):
    tables_dir = request.getfixturevalue(folder)
    assert rows_of(job(spark, tables_dir)) == duck_rows(sql, tables_dir, ["signal_messages"])


@pytest.mark.parametrize("width", [1, 3, 64])
def test_small_ranges_give_same_answer(spark, odd, width):
    """Cutting offsets into tiny ranges exercises the hand-over between ranges."""
    msgs = spark.read.parquet(f"{odd}/signal_messages.parquet")
    assert rows_of(M.retried_messages(msgs, width)) == rows_of(M.retried_messages(msgs))
    assert rows_of(M.late_messages(msgs, width)) == rows_of(M.late_messages(msgs))


def test_hour_counts(spark, odd):
    msgs = spark.read.parquet(f"{odd}/signal_messages.parquet")
    got = rows_of(M.hour_counts(M.dedupe_messages(msgs)))
    assert got == duck_rows(J.MESSAGE_COUNTS_PER_HOUR_SQL, odd, ["signal_messages"])


def test_format_example(spark):
    df = spark.createDataFrame([("t", 0, 1, 1585670400123, "x")], "topic string, partition int, offset long, ts_ms long, value string")
    assert M.format_message_times(df).first().ts_text == "2020-04-01 00:00:00"
    assert M.format_message_times(df, zone="UTC").first().ts_text == "2020-03-31 16:00:00"
