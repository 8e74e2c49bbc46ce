"""Numbering, ranking, wide-row arithmetic, bands and the delimited-table load."""

from __future__ import annotations

import datetime as dt
import os
import random
import uuid

from pyspark.sql import functions as F
from cumulus.operators.increments import iso_weekday
from cumulus.operators.ranking import number_rows, rank_by_ratio
from cumulus.operators.reshape import first_nonzero_day, project_by_position, range_total, weekday_deltas, wide_to_long


def test_number_rows_is_gapless_and_partition_independent(spark):
    rnd = random.Random(7)
    rows = [(rnd.choice(["b", "a", "c", None]), rnd.randint(0, 5)) for _ in range(400)]
    # A hot key: many identical copies of one row.
    rows += [("a", 1)] * 300
    df = spark.createDataFrame(rows, "k string, v int")
    order = [F.col("k").asc_nulls_first(), F.col("v").asc()]
    expected = sorted(rows, key=lambda r: ((r[0] is not None, r[0] or ""), r[1]))
    for parts in (1, 3, 8):
        out = number_rows(df.repartition(parts), order).orderBy("row_num").collect()
        assert [r["row_num"] for r in out] == list(range(1, len(rows) + 1))
        assert [(r["k"], r["v"]) for r in out] == expected


def test_rank_by_ratio_ties_and_nulls(spark):
    df = spark.createDataFrame([("B", 0.1), ("A", 0.1), ("C", None), ("D", 0.5)], "country string, r double")
    out = rank_by_ratio(df, "r", "country").orderBy("rank").collect()
    assert [(r["country"], r["rank"]) for r in out] == [("D", 1), ("A", 2), ("B", 3), ("C", 4)]


def _wide(spark, rows, start=dt.date(2020, 1, 22)):
    n = len(rows[0][1])
    names = [f"d_{(start + dt.timedelta(days=i)).strftime('%Y_%m_%d')}" for i in range(n)]
    data = [(k, *cells) for k, cells in rows]
    return spark.createDataFrame(data, ", ".join(["country_region string"] + [f"{c} string" for c in names]))


def test_first_nonzero_day_rules(spark):
    wide = _wide(
        spark,
        [
            ("a", ["0", "0", "2"]),
            ("b", ["0", "0", "0"]),
            ("c", [None, "0.0", "1"]),
            ("d", ["0", "-1", "0"]),
            ("e", ["", "x", "0.5"]),
        ],
    )
    got = {r[0]: r[1] for r in wide.select("country_region", first_nonzero_day(wide)).collect()}
    d0 = dt.date(2020, 1, 22)
    assert got == {
        "a": d0 + dt.timedelta(days=2),
        "b": None,
        "c": d0 + dt.timedelta(days=2),
        "d": d0 + dt.timedelta(days=1),
        "e": d0 + dt.timedelta(days=2),
    }


def test_range_total_is_64_bit_and_skips_junk(spark):
    wide = _wide(spark, [("a", ["30000000"] * 90), ("b", [None, "x", "5"] * 30)])
    got = dict(
        wide.select(
            "country_region", range_total(wide, dt.date(2020, 1, 22), dt.date(2020, 4, 20))
        ).collect()
    )
    assert got == {"a": 2_700_000_000, "b": 150}
    empty = dict(wide.select("country_region", range_total(wide, dt.date(2019, 1, 1), dt.date(2019, 2, 1))).collect())
    assert empty == {"a": 0, "b": 0}


def test_wide_to_long_and_weekday_deltas(spark):
    wide = _wide(spark, [("a", [str(i) for i in range(15)]), ("a", [str(i) for i in range(15)])])
    long = wide_to_long(wide, ["country_region"])
    assert long.count() == 30
    deltas = weekday_deltas(wide, ["country_region"]).orderBy("date").collect()
    # 2020-01-25 and 2020-02-01 are the Saturdays among the 15 days.
    assert [(r["date"], r["new_cases"]) for r in deltas] == [
        (dt.date(2020, 1, 25), 3), (dt.date(2020, 1, 25), 3),
        (dt.date(2020, 2, 1), 7), (dt.date(2020, 2, 1), 7),
    ]


def test_csv_readers_round_trip(spark, scratch, data_dir):
    from cumulus.sources.feeds import feed, read_csv_inferred, read_csv_quoted, read_csv_strings

    wide = feed(spark, data_dir, "confirmed_global")
    path = os.path.join(scratch, f"wide-{uuid.uuid4().hex[:8]}")
    wide.write.options(header=True, quote='"', escape='"', nullValue=None).csv(path)
    quoted = read_csv_quoted(spark, path)
    assert quoted.columns == wide.columns
    key = ["province_state", "country_region", "lat", "long"]
    assert quoted.select(*key).exceptAll(wide.select(*key)).count() == 0
    assert any("," in r[0] for r in quoted.select("country_region").distinct().collect())
    strings = read_csv_strings(spark, path)
    assert {t for _, t in strings.dtypes} == {"string"}
    inferred = read_csv_inferred(spark, path)
    assert dict(inferred.dtypes)["d_2020_01_22"] in ("int", "bigint", "double")


def test_columns_by_position_and_day_numbers(spark):
    df = spark.sql("SELECT 1 AS a, DATE'2020-01-20' AS monday, DATE'2020-01-26' AS sunday, 4 AS d")
    assert project_by_position(df, range(1, 3)).columns == ["monday", "sunday"]
    assert project_by_position(df, [3, 0]).first() == (4, 1)
    assert df.select(iso_weekday("monday"), iso_weekday("sunday")).first() == (1, 7)
