"""The distributed prefix sum gives the same starts as a sequential pass, for any number of ranges."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from lathe.operators.sequence import with_global_offsets

rows = st.dictionaries(st.tuples(st.text("ab_.", min_size=1, max_size=3), st.integers(0, 50)),
                       st.integers(0, 1000), min_size=1, max_size=60)


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows, st.sampled_from([1, 2, 7, 32]))
def test_starts_match_sequential_prefix_sum(spark, weights, ranges):
    data = [(name, key, w) for (name, key), w in weights.items()]
    df = spark.createDataFrame(data, "name string, key int, w long")
    got = {(r.name, r.key): r.start for r in with_global_offsets(df, ["name", "key"], "w", num_ranges=ranges).collect()}
    want, total = {}, 0
    for name, key, w in sorted(data, key=lambda x: (x[0].encode("utf-8"), x[1])):
        want[(name, key)] = total
        total += w
    assert got == want
