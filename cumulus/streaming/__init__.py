"""Incremental and streaming maintenance of the daily and weekly tables."""

from cumulus.streaming.daily_merge import (
    merge_reports,
    read_daily,
    read_rejected,
    read_weekly,
    refresh_weekly,
    run_until_caught_up,
    start_report_stream,
    state_paths,
    update_weekly,
)

__all__ = [
    "merge_reports",
    "read_daily",
    "read_rejected",
    "read_weekly",
    "refresh_weekly",
    "run_until_caught_up",
    "start_report_stream",
    "state_paths",
    "update_weekly",
]
