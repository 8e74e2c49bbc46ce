"""Column expressions: text parsers, rates, rounding and labels."""
from cumulus.functions.parsing import (
    count_decimal,
    count_value,
    day_column_date,
    day_name_to_date,
    is_blank,
    latitude,
    report_date,
    update_time,
)

__all__ = [
    "count_decimal",
    "count_value",
    "day_column_date",
    "day_name_to_date",
    "is_blank",
    "latitude",
    "report_date",
    "update_time",
]
