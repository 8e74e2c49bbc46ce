"""Reading the feeds and writing result tables."""
from cumulus.sources.feeds import (
    COUNT_COLUMNS,
    DETAIL_FEEDS,
    GLOBAL_FEEDS,
    REPORT_COLUMNS,
    daily_reports,
    drop_header_copies,
    feed,
    read_csv_inferred,
    read_csv_quoted,
    read_csv_strings,
)
from cumulus.sources.tables import (
    checkpointed,
    ensure_checkpoint_dir,
    output_root,
    read_table,
    table_exists,
    table_path,
    unique_name,
    write_table,
)

__all__ = [
    "COUNT_COLUMNS",
    "DETAIL_FEEDS",
    "GLOBAL_FEEDS",
    "REPORT_COLUMNS",
    "checkpointed",
    "daily_reports",
    "drop_header_copies",
    "ensure_checkpoint_dir",
    "feed",
    "output_root",
    "read_csv_inferred",
    "read_csv_quoted",
    "read_csv_strings",
    "read_table",
    "table_exists",
    "table_path",
    "unique_name",
    "write_table",
]
