"""How many days deaths trail cases."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.operators.panel import FIRST_DAY, LAST_DAY
from cumulus.operators.reshape import known_changes
from cumulus.plans import duck
from cumulus.sources.feeds import feed

LONGEST_LAG = 42


def best_lag(cases: np.ndarray, deaths: np.ndarray, longest: int = LONGEST_LAG) -> int | None:
    """The lag at which new deaths follow new cases most closely, up to ``longest`` days.

    Correlations are compared to 6 places; the shorter of tied lags wins.
    None if cases or deaths don't vary at any lag.
    """
    later, found = deaths[longest:], []
    for lag in range(longest + 1):
        earlier = cases[longest - lag : len(cases) - lag]
        if len(later) and np.ptp(earlier) and np.ptp(later):
            found.append((-round(float(np.corrcoef(earlier, later)[0, 1]), 6), lag))
    return min(found)[1] if found else None


def lagged_fatality(confirmed: DataFrame, deaths: DataFrame, longest: int = LONGEST_LAG) -> DataFrame:
    """Per country in both wide feeds: the lag of deaths, and deaths against the cases of that time.

    Rows are reduced to changes per country and day before they meet. A
    country's series is one row, as long as the calendar; its numbers reach
    Python as plain arrays, which take a small part of the memory of one
    object per day.
    """
    size = (LAST_DAY - FIRST_DAY).days + 1

    @F.pandas_udf("lag_days int, confirmed bigint, deaths bigint")
    def compare(days: pd.Series, new_cases: pd.Series, new_deaths: pd.Series) -> pd.DataFrame:
        def one(at: np.ndarray, *new: np.ndarray) -> tuple[int | None, int | None, int]:
            cases, died = np.zeros(size, np.int64), np.zeros(size, np.int64)
            cases[at], died[at] = new
            lag = best_lag(cases, died, longest)
            return lag, None if lag is None else int(cases[: size - lag].sum()), int(died.sum())

        found = [one(*x) for x in zip(days, new_cases, new_deaths)]
        return pd.DataFrame({name: pd.array([x[k] for x in found], "Int64") for k, name in enumerate(("lag_days", "confirmed", "deaths"))})

    def changes(wide: DataFrame, name: str) -> DataFrame:
        rows = known_changes(wide, ["country_region"])
        day = F.coalesce(F.date_diff("observation_date", F.lit(FIRST_DAY)), F.lit(0))
        return rows.select("country_region", day.alias("day"), *[(F.coalesce("change", F.lit(0)) if x == name else F.lit(0)).cast("long").alias(x) for x in ("cases", "deaths")], F.lit(name).alias("feed"))

    both = changes(confirmed, "cases").unionByName(changes(deaths, "deaths"))
    daily = both.groupBy("country_region", "day").agg(F.sum("cases").alias("cases"), F.sum("deaths").alias("deaths"), F.min("feed").alias("low"), F.max("feed").alias("high"))
    series = daily.groupBy("country_region").agg(F.collect_list(F.struct("day", "cases", "deaths")).alias("days"), F.min("low").alias("low"), F.max("high").alias("high"))
    found = series.where("low <> high").select("country_region", compare("days.day", "days.cases", "days.deaths").alias("found")).select("country_region", "found.*")
    return found.withColumn("fatality_rate", F.when(F.col("confirmed") != 0, F.col("deaths") / F.col("confirmed") * 100))


def death_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many days deaths trail cases in each country, and the fatality rate against the cases of that time."""
    return lagged_fatality(feed(spark, data_dir, "confirmed_global"), feed(spark, data_dir, "deaths_global"))


def _new_sql(table: str) -> str:
    cells = duck.long_cells(f"(SELECT row_number() OVER () AS rid, * FROM {table})", "rid, country_region")
    return f"""(
  SELECT *, total - lag(total, 1, 0) OVER (PARTITION BY country_region ORDER BY observation_date) AS new FROM (
    SELECT country_region, observation_date, CAST(sum(total) AS BIGINT) AS total FROM (
      SELECT *, coalesce(last_value({duck.count_value('cell')} IGNORE NULLS) OVER (PARTITION BY rid ORDER BY observation_date), 0) AS total FROM {cells})
    GROUP BY country_region, observation_date))"""


DEATH_LAG_SQL = f"""
WITH cases AS MATERIALIZED (SELECT * FROM {_new_sql('confirmed_global')}),
died AS MATERIALIZED (SELECT * FROM {_new_sql('deaths_global')}),
fits AS (
  SELECT d.country_region, lag, round(corr(d.new, c.new), 6) AS fit
  FROM died d CROSS JOIN range({LONGEST_LAG + 1}) AS lags(lag)
  JOIN cases c ON c.country_region = d.country_region AND c.observation_date = d.observation_date - CAST(lag AS INTEGER)
  WHERE d.observation_date >= DATE '{FIRST_DAY}' + {LONGEST_LAG}
  GROUP BY d.country_region, lag HAVING min(d.new) < max(d.new) AND min(c.new) < max(c.new)
),
best AS (SELECT country_region, CAST(lag AS INTEGER) AS lag_days FROM fits QUALIFY row_number() OVER (PARTITION BY country_region ORDER BY fit DESC, lag) = 1)
SELECT d.country_region, lag_days, c.total AS confirmed, d.total AS deaths, CASE WHEN c.total <> 0 THEN d.total / c.total * 100 END AS fatality_rate
FROM died d LEFT JOIN best USING (country_region)
LEFT JOIN cases c ON c.country_region = d.country_region AND c.observation_date = d.observation_date - lag_days
WHERE d.observation_date = DATE '{LAST_DAY}' AND d.country_region IN (SELECT country_region FROM cases)
"""
