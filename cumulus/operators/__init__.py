"""DataFrame -> DataFrame building blocks shared by the reports."""
from cumulus.operators.cleaning import (
    bad_date_reports,
    clean_reports,
    daily_table,
    distinct_reports,
    latest_daily_table,
    latest_reports,
    province_daily_table,
    sum_counts,
    typed_reports,
)
from cumulus.operators.increments import (
    counter_decreases,
    daily_increments,
    diff_exact_offset,
    diff_previous_row,
    iso_weekday,
    on_weekday,
    weekly_increments,
)
from cumulus.operators.ranking import number_rows, rank_by_ratio, top_k_per_group
from cumulus.operators.reshape import (
    day_array,
    day_columns,
    days_between,
    first_nonzero_day,
    project_by_position,
    range_total,
    exploded_days,
    sum_days_by,
    weekday_deltas,
    wide_to_long,
)

__all__ = [
    "bad_date_reports",
    "clean_reports",
    "daily_table",
    "day_array",
    "day_columns",
    "days_between",
    "diff_exact_offset",
    "diff_previous_row",
    "distinct_reports",
    "first_nonzero_day",
    "iso_weekday",
    "latest_daily_table",
    "latest_reports",
    "number_rows",
    "on_weekday",
    "project_by_position",
    "province_daily_table",
    "range_total",
    "rank_by_ratio",
    "sum_counts",
    "exploded_days",
    "sum_days_by",
    "top_k_per_group",
    "typed_reports",
    "weekday_deltas",
    "weekly_increments",
    "wide_to_long",
]
