"""Silent regions found by a stream, whatever the order of arrival."""

from __future__ import annotations

import os
import uuid

import pytest
from compare import assert_same_rows

from cumulus.sources.feeds import daily_reports
from cumulus.streaming.silences import SILENT_REGIONS_SQL, read_silences, start_silence_stream


@pytest.mark.parametrize("late_first", [False, True])
def test_silences_are_revised_by_late_reports(spark, scratch, data_dir, late_first):
    raw = daily_reports(spark, data_dir)
    root = os.path.join(scratch, f"silences-{uuid.uuid4().hex}")
    landing, state, checkpoint = (os.path.join(root, x) for x in ("landing", "state", "checkpoint"))
    assert read_silences(spark, state).collect() == []
    # Every third report comes in a delivery of its own, so most silences found first are too long.
    for late in (late_first, not late_first):
        raw.where("sno % 3 = 0" if late else "sno % 3 > 0 OR sno % 7 = 0").coalesce(2).write.mode("append").parquet(landing)
        start_silence_stream(spark, landing, raw.schema, state, checkpoint).awaitTermination()
    assert_same_rows(read_silences(spark, state), data_dir, SILENT_REGIONS_SQL)
