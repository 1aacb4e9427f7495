"""The command-line runner finds the jobs and writes a job's result."""

from __future__ import annotations

import tempfile

from lathe.__main__ import jobs, main


def test_runs_a_job(spark, sf):
    out = tempfile.mkdtemp(prefix="lathe-cli-") + "/features"
    assert main(["run", "slot_features", sf, "--out", out]) == 0
    from lathe.plans.signals import slot_features
    from tests.conftest import rows_of

    assert rows_of(spark.read.parquet(out)) == rows_of(slot_features(spark, sf))
