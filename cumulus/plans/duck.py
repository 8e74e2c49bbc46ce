"""DuckDB SQL fragments for the checking SQL of the reports.

Each report module keeps, beside its Spark code, a DuckDB query stating what
the report returns over the same tables registered as views.  The tests run
both and compare.  These helpers spell the shared parsing rules once, in
DuckDB's dialect.
"""

from __future__ import annotations


def count_decimal(c: str) -> str:
    """Count text as an exact decimal; junk, empty text and NaN give NULL."""
    return f"TRY_CAST(trim({c}) AS DECIMAL(38,18))"


def count_value(c: str) -> str:
    """Count text truncated toward zero to a BIGINT."""
    return f"CAST(trunc({count_decimal(c)}) AS BIGINT)"


def report_date(c: str) -> str:
    """Month/day/year text (two-digit years as 20yy) to a DATE, NULL if impossible."""
    part = f"string_split({c}, '/')"
    year = f"(CASE WHEN length({part}[3]) = 2 THEN 2000 + CAST({part}[3] AS INTEGER) ELSE CAST({part}[3] AS INTEGER) END)"
    return (
        f"(CASE WHEN regexp_full_match({c}, '[0-9]{{1,2}}/[0-9]{{1,2}}/([0-9]{{4}}|[0-9]{{2}})') "
        f"THEN TRY_CAST(printf('%04d-%02d-%02d', {year}, CAST({part}[1] AS INTEGER), CAST({part}[2] AS INTEGER)) AS DATE) END)"
    )


def update_time(c: str) -> str:
    """Publication time text to a TIMESTAMP, NULL if not one of the accepted forms."""
    short = "([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}) ([0-9]{1,2}):([0-9]{1,2})"
    iso = "([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})[T ]([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})"

    def g(pattern: str, i: int) -> str:
        return f"CAST(regexp_extract({c}, '^{pattern}$', {i}) AS INTEGER)"

    short_ts = (
        f"TRY_CAST(printf('%04d-%02d-%02d %02d:%02d:00', 2000 + {g(short, 3)}, {g(short, 1)}, "
        f"{g(short, 2)}, {g(short, 4)}, {g(short, 5)}) AS TIMESTAMP)"
    )
    iso_ts = (
        f"TRY_CAST(printf('%04d-%02d-%02d %02d:%02d:%02d', {g(iso, 1)}, {g(iso, 2)}, {g(iso, 3)}, "
        f"{g(iso, 4)}, {g(iso, 5)}, {g(iso, 6)}) AS TIMESTAMP)"
    )
    return (
        f"(CASE WHEN regexp_full_match({c}, '{short}') THEN {short_ts} "
        f"WHEN regexp_full_match({c}, '{iso}') THEN {iso_ts} END)"
    )


def latitude(c: str) -> str:
    """Coordinate text to a DOUBLE; NULL for junk and NaN."""
    v = f"TRY_CAST(trim({c}) AS DOUBLE)"
    return f"(CASE WHEN isnan({v}) THEN NULL ELSE {v} END)"


def day_date(name_col: str) -> str:
    """Day-column name d_yyyy_MM_dd to its DATE."""
    return f"CAST(strptime(substr({name_col}, 3), '%Y_%m_%d') AS DATE)"


def long_cells(table: str, ids: str, cell: str = "cell") -> str:
    """One row per input row and day column of a wide table, NULL cells kept."""
    days = "COLUMNS('^d_[0-9]{4}_[0-9]{2}_[0-9]{2}$')"
    return (
        f"(SELECT {ids}, {day_date('day')} AS observation_date, {cell} "
        f"FROM (SELECT {ids}, {days} FROM {table}) "
        f"UNPIVOT INCLUDE NULLS ({cell} FOR day IN ({days})))"
    )


def distinct_reports() -> str:
    return (
        "(SELECT DISTINCT observation_date, province_state, country_region, last_update, "
        "confirmed, deaths, recovered FROM daily_reports)"
    )


def clean_reports() -> str:
    """Distinct reports, typed, with a valid date."""
    return (
        f"(SELECT country_region, province_state, {report_date('observation_date')} AS observation_date, "
        f"{count_value('confirmed')} AS confirmed, {count_value('deaths')} AS deaths, "
        f"{count_value('recovered')} AS recovered FROM {distinct_reports()} "
        f"WHERE {report_date('observation_date')} IS NOT NULL)"
    )


def latest_reports() -> str:
    """Per region and day the latest published report, typed, with a valid date."""
    return (
        f"(SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY country_region, province_state, observation_date "
        f"ORDER BY published DESC NULLS LAST, sno DESC) AS rn FROM {typed_reports()}) WHERE rn = 1)"
    )


def typed_reports() -> str:
    """All reports with a valid date, with publication time and serial number."""
    return (
        f"(SELECT country_region, province_state, {report_date('observation_date')} AS observation_date, "
        f"{update_time('last_update')} AS published, sno, {count_value('confirmed')} AS confirmed, "
        f"{count_value('deaths')} AS deaths, {count_value('recovered')} AS recovered FROM daily_reports "
        f"WHERE {report_date('observation_date')} IS NOT NULL)"
    )


def daily_table() -> str:
    """The daily table: counters summed per country and date."""
    return (
        "(SELECT country_region, observation_date, CAST(sum(confirmed) AS BIGINT) AS confirmed, "
        "CAST(sum(deaths) AS BIGINT) AS deaths, CAST(sum(recovered) AS BIGINT) AS recovered "
        f"FROM {clean_reports()} GROUP BY country_region, observation_date)"
    )


def weekly_previous_row(daily: str, keys: str = "country_region") -> str:
    """Saturday rows differenced against the key's previous Saturday present."""
    w = f"OVER (PARTITION BY {keys} ORDER BY observation_date)"
    return (
        f"(SELECT {keys}, observation_date AS date, "
        f"confirmed - lag(confirmed, 1, 0) {w} AS new_cases, "
        f"deaths - lag(deaths, 1, 0) {w} AS new_deaths, "
        f"recovered - lag(recovered, 1, 0) {w} AS new_recovered "
        f"FROM {daily} WHERE dayofweek(observation_date) = 6)"
    )


def plain_decimal_text(x: str, places: int) -> str:
    """Rounded number as plain text: 2.5 -> '2.5', 2 -> '2.0'."""
    t = f"rtrim(CAST(CAST(round({x}, {places}) AS DECIMAL(38,{places})) AS VARCHAR), '0')"
    return f"(CASE WHEN {t} LIKE '%.' THEN {t} || '0' ELSE {t} END)"
