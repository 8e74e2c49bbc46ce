"""Outbreaks: neighbouring areas with high incidence in the same week."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.functions.parsing import latitude
from cumulus.operators.components import connected_components
from cumulus.operators.increments import on_weekday
from cumulus.plans.areas import incidence, one_per_area
from cumulus.sources.feeds import feed
from cumulus.sources.tables import checkpointed

EARTH_RADIUS_KM = 6371.0


def finite_degrees(column: str) -> Column:
    """Coordinate text as a double; NULL unless it is a finite number."""
    value = latitude(column)
    return F.when(F.abs(value) < float("inf"), value)


def distance_km(lat_a: str, long_a: str, lat_b: str, long_b: str) -> Column:
    """Distance along the surface of the earth between two points in degrees."""
    a, b = F.radians(lat_a), F.radians(lat_b)
    half = F.pow(F.sin((a - b) / 2), 2) + F.cos(a) * F.cos(b) * F.pow(F.sin((F.radians(long_a) - F.radians(long_b)) / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def clusters(hot: DataFrame, reach_km: float = 100.0) -> DataFrame:
    """Join areas at most ``reach_km`` apart, directly or through others, on each date.

    ``hot`` has one row per date and area: date, uid, lat, long, new_cases and
    population; areas without coordinates stay alone. Space is cut into cubes
    so small that all areas of one are within reach of each other and need no
    comparing; only areas of different nearby cubes are. Returns date, cluster
    (its smallest uid), areas, new_cases and population.
    """
    # The straight line that spans the reach, and the cube with that diagonal; a little less, for rounding.
    edge = 2 * EARTH_RADIUS_KM * math.sin(min(reach_km / (2 * EARTH_RADIUS_KM), math.pi / 2)) / math.sqrt(3) * (1 - 1e-9)
    lat, long = F.radians("lat"), F.radians("long")
    place = [F.floor(EARTH_RADIUS_KM * x / edge) for x in (F.cos(lat) * F.cos(long), F.cos(lat) * F.sin(long), F.sin(lat))]
    placed = hot.withColumn("cube", F.when(F.col("lat").isNotNull() & F.col("long").isNotNull(), F.array(*place)))
    # An area without coordinates is a group of its own. Names sort by date, then by the smallest uid.
    group = ["date", "cube", F.when(F.col("cube").isNull(), F.col("uid")).alias("alone")]
    names = placed.groupBy(*group).agg(F.min("uid").alias("first"), F.count("*").alias("areas"), F.sum("new_cases").alias("new_cases"), F.sum("population").alias("population"))
    named = checkpointed(names.withColumn("node", F.concat_ws(" ", F.col("date").cast("string"), "first")))

    points = placed.where("cube IS NOT NULL").select("date", "cube", "lat", "long").distinct().join(named.select("date", "cube", "node"), ["date", "cube"])
    # Cubes within reach are at most two apart on each axis; each pair of cubes is met once.
    steps = [[x, y, z] for x in range(-2, 3) for y in range(-2, 3) for z in range(-2, 3) if (x, y, z) > (0, 0, 0)]
    nearby = F.explode(F.array(*[F.array(*[F.col("cube")[k] + step for k, step in enumerate(x)]) for x in steps]))
    left = points.select("date", nearby.alias("cube"), F.col("lat").alias("lat_a"), F.col("long").alias("long_a"), F.col("node").alias("a"))
    right = points.select("date", "cube", F.col("lat").alias("lat_b"), F.col("long").alias("long_b"), F.col("node").alias("b"))
    links = left.join(right, ["date", "cube"]).where(distance_km("lat_a", "long_a", "lat_b", "long_b") <= reach_km).select("a", "b").distinct()

    joined = named.join(connected_components(links), "node", "left").withColumn("cluster", F.coalesce("component", "node"))
    sums = joined.groupBy("date", "cluster").agg(*[F.sum(x).alias(x) for x in ("areas", "new_cases", "population")])
    return sums.withColumn("cluster", F.expr("substring(cluster, length(CAST(date AS STRING)) + 2)"))


def outbreak_clusters(spark: SparkSession, data_dir: str, least_incidence: float = 200.0, reach_km: float = 100.0) -> DataFrame:
    """Outbreaks of every Saturday: areas with high incidence that lie near each other, as one row each."""
    confirmed = feed(spark, data_dir, "confirmed_us")
    rates = on_weekday(incidence(confirmed, feed(spark, data_dir, "deaths_us")), "observation_date").where(F.col("incidence") >= least_incidence)
    places = one_per_area(confirmed, finite_degrees("lat").alias("lat"), finite_degrees("long_").alias("long"))
    hot = rates.select(F.col("observation_date").alias("date"), "uid", "new_cases", "population").join(places, "uid")
    return clusters(checkpointed(hot), reach_km)
