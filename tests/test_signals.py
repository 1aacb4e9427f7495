"""Readings-table jobs against DuckDB statements of the same results, and small built cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lathe.operators import readings as R
from lathe.plans import signals as S
from tests.conftest import duck_rows, rows_of

CASES = [
    (S.slot_features, S.SLOT_FEATURES_SQL),
    (S.cast_readings, S.CAST_READINGS_SQL),
    (S.filter_slot, S.FILTER_SLOT_SQL),
    (S.distinct_slots, S.DISTINCT_SLOTS_SQL),
    (S.quarantine_bad_readings, S.QUARANTINE_READINGS_SQL),
    (S.dedupe_feature_archive, S.DEDUPE_FEATURE_ARCHIVE_SQL),
    (S.merge_slot_features, S.MERGE_SLOT_FEATURES_SQL),
    (S.scan_table, S.SCAN_TABLE_SQL),
    (S.slot_mean, S.SLOT_MEAN_SQL),
    (S.slot_min, S.SLOT_MIN_SQL),
    (S.slot_max, S.SLOT_MAX_SQL),
    (S.slot_rms, S.SLOT_RMS_SQL),
    (S.sink_partition, S.SINK_PARTITION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_against_duckdb(spark, request, job, sql, folder):
    tables_dir = request.getfixturevalue(folder)
    assert rows_of(job(spark, tables_dir)) == duck_rows(sql, tables_dir, ["readings", "feature_archive"])


def test_feature_laws(spark, odd):
    for r in S.slot_features(spark, odd).collect():
        assert r.min_value <= r.average_value + 1e-9 <= r.max_value + 2e-9
        assert abs(r.average_value) <= r.root_mean_square + 1e-9


def test_validation_rules(spark):
    rows = [
        ("8", "1448.10", "1.0"), ("8", "1448.10", " 0.5"), ("8", "1448.10", "NaN"), ("8", "1448.10", "0,25"),
        ("8", "1448.10", ""), ("8", "1448.10", None), ("x", "1448.10", "1.0"), ("8", "14:08:53", "1.0"),
        ("8", "1448.10", "1e5"), ("8", "1448.10", "-.5"), ("8", "1448.10", "Infinity"), ("8", "1.2.3", "1"),
        ("8", "1448.10", "1.0\n"), ("88", "1448", "2"),
    ]
    df = spark.createDataFrame(rows, "id string, date string, value string")
    reasons = [r.reason for r in R.quarantine_readings(df).orderBy(F.monotonically_increasing_id()).collect()]
    assert reasons == ["bad_value", "bad_value", "bad_value", "bad_value", "null_value", "bad_slot",
                       "bad_token", "bad_value", "bad_token", "bad_value", "bad_slot"]
    typed = R.cast_readings(df).collect()
    assert sorted(r.value for r in typed) == [-0.5, 1.0, 100000.0]


def test_percentiles_within_rank_error(spark, sf):
    typed = R.cast_readings(spark.read.parquet(f"{sf}/readings.parquet"))
    approx = {r.time_slot: r for r in R.slot_percentiles(typed).collect()}
    by_slot: dict[float, list[float]] = {}
    for r in typed.collect():
        by_slot.setdefault(r.time_slot, []).append(r.value)
    import math

    for slot, values in by_slot.items():
        values.sort()
        n = len(values)
        a = approx[slot]
        assert a.n == n
        for q, got in ((0.5, a.p50), (0.95, a.p95)):
            exact_rank = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(rk - exact_rank) for rk in ranks) <= 0.01 * n + 1


def test_preview_three_rows(spark, sf):
    got = S.preview_table(spark, sf).collect()
    assert len(got) == 3
    table = [tuple(r) for r in spark.read.parquet(f"{sf}/readings.parquet").collect()]
    for r in got:
        assert tuple(r) in table
