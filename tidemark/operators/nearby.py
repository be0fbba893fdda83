"""Sums over the rows within a distance on the globe.

Rows at the same place are added up first.  Places are put into a grid of cubes
whose edges are as long as the distance; places that are near each other lie in the
same or in touching cubes, also across the date line and at the poles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions import col_of
from tidemark.functions.numeric import is_finite

EARTH_KM = 6371.0


def distance_km(longitude_a: Column, latitude_a: Column, longitude_b: Column, latitude_b: Column) -> Column:
    """Great-circle distance of two places given in degrees; the same in both directions."""
    across = F.sin(F.radians(longitude_a - longitude_b) / 2)
    along = F.sin(F.radians(latitude_a - latitude_b) / 2)
    half = along * along + F.cos(F.radians(latitude_a)) * F.cos(F.radians(latitude_b)) * across * across
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def _cubes(longitude: Column, latitude: Column, edge_km: float) -> list[Column]:
    """Numbers of the cube that holds a place, along three axes through the globe."""
    around, up = F.radians(longitude), F.radians(latitude)
    axes = (F.cos(up) * F.cos(around), F.cos(up) * F.sin(around), F.sin(up))
    return [F.floor(axis * EARTH_KM / edge_km).cast("int") for axis in axes]


def sums_nearby(df: DataFrame, longitude: str, latitude: str, value: Column, km: float) -> DataFrame:
    """For each place of ``df``: the count and sum of ``value`` over all rows within ``km``.

    Gives the place's two columns, ``nearby_n`` and ``nearby_sum``; null values don't
    count, and the place's own rows do.  Rows without finite coordinates have no place.
    """
    places = (
        df.filter(is_finite(col_of(longitude)) & is_finite(col_of(latitude)))
        .groupBy(col_of(longitude).alias("x"), col_of(latitude).alias("y"))
        .agg(F.count(value).alias("n"), F.sum(value).alias("total"))
        # one a little longer edge, so that rounding puts no neighbour two cubes away
        .withColumns(dict(zip("abc", _cubes(F.col("x"), F.col("y"), km * 1.001), strict=True)))
    )
    around = places.select("x", "y", "a", "b", "c")
    for axis in "abc":
        around = around.withColumn(axis, F.explode(F.sequence(F.col(axis) - 1, F.col(axis) + 1)))
    others = places.filter("n > 0").select("a", "b", "c", F.col("x").alias("other_x"), F.col("y").alias("other_y"), "n", "total")
    return (
        around.join(others, ["a", "b", "c"])
        .filter(distance_km(F.col("x"), F.col("y"), F.col("other_x"), F.col("other_y")) <= km)
        .groupBy("x", "y")
        .agg(F.sum("n").alias("nearby_n"), F.sum("total").alias("nearby_sum"))
        .withColumnsRenamed({"x": longitude, "y": latitude})
    )
