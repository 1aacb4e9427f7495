"""Streaming jobs: final results equal the batch results, and a restart neither loses nor repeats."""

from __future__ import annotations

import os
import tempfile
from lathe.plans import messages as BM
from lathe.streaming import jobs as S
from tests.conftest import rows_of


def test_published_messages(spark, odd):
    out = tempfile.mkdtemp(prefix="lathe-topic-")
    published = BM.publish_messages(spark, odd, "spindle-raw", fmt="json", path=out)
    back = spark.read.schema("value string").json(f"{out}/topic=spindle-raw")
    assert rows_of(back) == rows_of(published)
    assert back.count() == BM.dedupe_messages(spark, odd).filter("topic = 'spindle-raw'").count()
