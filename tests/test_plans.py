"""Plan checks: flagship jobs scan their input once, run no Python, and push filters to the scan."""

from __future__ import annotations

import re

import pytest

from lathe.plans import games, signals


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [signals.slot_features, games.team_standings])
def test_one_scan_no_python(spark, sf, job):
    plan = _plan(job(spark, sf))
    assert plan.count("FileScan parquet") == 1
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas"):
        assert node not in plan


def test_range_filters_reach_the_scan(spark, sf):
    plan = _plan(games.count_games(spark, sf))
    pushed = plan[plan.index("PushedFilters"):].split("]")[0]
    assert "GreaterThan(time" in pushed and "LessThan(time" in pushed


def test_only_needed_columns_are_read(spark, sf):
    plan = _plan(games.team_standings(spark, sf))
    schema = plan[plan.index("ReadSchema"):].split(">")[0]
    assert "time" in schema and "game" in schema and "result" not in schema and "hosts" not in schema


def test_partition_order_checks_window_per_offset_range(spark, sf):
    """No window is keyed by the topic partition alone over raw messages."""
    from lathe.plans import messages

    for job in (messages.retried_messages, messages.late_messages):
        plan = _plan(job(spark, sf))
        specs = re.findall(r"Window \[.*?\], \[([^\]]*)\], \[", plan)
        assert specs and any("range_id" in spec for spec in specs), plan
        # Windows over whole topic partitions only ever see the per-range summary.
        for spec in specs:
            if "range_id" not in spec:
                assert "offset" not in spec


def test_top_words_limit_runs_before_the_shuffle(spark, sf):
    from lathe.plans import words

    plan = _plan(words.top_words(spark, sf))
    assert "WindowGroupLimit" in plan and "Partial" in plan
