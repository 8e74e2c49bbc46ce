"""Reading the raw feeds.

The feeds land as Parquet with every column as text (as a header-only CSV
read gives them), one table per feed:

- ``daily_reports``: long reports, one row per region, day and publication.
- ``confirmed_global``, ``deaths_global``, ``recovered_global``: wide series,
  one row per location, then one column per day named d_yyyy_MM_dd.
- ``confirmed_us``, ``deaths_us``: wide series of county-level areas.

CSV readers for the original text files are here too.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Columns of the long daily reports, apart from the serial number ``sno``.
REPORT_COLUMNS = [
    "observation_date",
    "province_state",
    "country_region",
    "last_update",
    "confirmed",
    "deaths",
    "recovered",
]
COUNT_COLUMNS = ["confirmed", "deaths", "recovered"]

GLOBAL_FEEDS = {
    "confirmed": "confirmed_global",
    "deaths": "deaths_global",
    "recovered": "recovered_global",
}
DETAIL_FEEDS = {
    "confirmed": "confirmed_us",
    "deaths": "deaths_us",
}


def feed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One feed table from the folder ``data_dir``."""
    return spark.read.parquet(posixpath.join(data_dir, f"{name}.parquet"))


def daily_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed(spark, data_dir, "daily_reports")


def drop_header_copies(df: DataFrame, column: str = "uid") -> DataFrame:
    """Remove copies of the header line: rows whose ``column`` holds its own name.

    The test is NULL-safe, so rows with a NULL in that column survive.
    """
    return df.where(~F.col(column).eqNullSafe(F.lit(column)))


#: Options under which comma-separated text keeps every value as it is.
CSV_AS_WRITTEN = {
    "quote": '"',
    "escape": '"',
    "multiLine": True,
    "nullValue": "\\N",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_csv_strings(spark: SparkSession, path: str, **options) -> DataFrame:
    """A CSV file with a header; every column read as text."""
    return spark.read.options(header=True, **options).csv(path)


def read_csv_inferred(spark: SparkSession, path: str, **options) -> DataFrame:
    """A CSV file with a header and inferred column types (an extra pass over the file)."""
    return spark.read.options(header=True, sep=",", inferSchema=True, **options).csv(path)


def read_csv_quoted(spark: SparkSession, path: str, **options) -> DataFrame:
    """A wide CSV file whose quoted fields may contain commas.

    Quotes are removed from the values, so a name such as "Isle, North"
    comes back as Isle, North and joins with the other feeds.
    """
    return spark.read.options(
        header=True, quote='"', escape='"', ignoreLeadingWhiteSpace=True, **options
    ).csv(path)
