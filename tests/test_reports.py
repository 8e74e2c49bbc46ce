"""Every report against its DuckDB checking SQL, on the small and the odd tables."""

from __future__ import annotations

import os

import pytest
from compare import assert_same_rows


def test_refresh_never_returns_tables_of_other_data(spark, scratch):
    from cumulus.plans import refresh

    rows = "sno long, observation_date string, province_state string, country_region string, last_update string, confirmed string, deaths string, recovered string"
    folders = [os.path.join(scratch, f"refresh-{n}") for n in ("5", "8")]
    for folder in folders:
        spark.createDataFrame([(1, "1/25/20", None, "A", None, folder[-1], "0", "0")], rows).write.parquet(f"{folder}/daily_reports.parquet")
    steps = refresh.REFRESH_STEPS[:1]
    logs = [refresh.refresh_reports(spark, folder, steps=steps).first() for folder in folders]
    assert [spark.read.parquet(x["path"]).first()["confirmed"] for x in logs] == [5, 8]
    with pytest.raises(ValueError, match="other data"):
        refresh.refresh_reports(spark, folders[0], run=logs[1]["run"], steps=steps)
