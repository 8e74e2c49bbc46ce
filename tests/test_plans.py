"""Physical-plan checks: JVM-side expressions, pushdown, no single-task steps."""

from __future__ import annotations


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_latest_reports_use_hash_aggregation(spark, data_dir):
    from cumulus.operators.cleaning import latest_daily_table
    from cumulus.sources.feeds import daily_reports

    plan = _plan(latest_daily_table(daily_reports(spark, data_dir)))
    assert "SortAggregate" not in plan and "ObjectHashAggregate" not in plan
    assert "partial_max_by" in plan
