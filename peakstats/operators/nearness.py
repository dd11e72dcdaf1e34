"""Pairs of places that lie near each other on the globe."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EARTH_KM = 6371.0


def near_pairs(points: DataFrame, key: str, lat: str, lon: str, radius_km: float) -> DataFrame:
    """``(key, neighbour)`` for all ordered pairs of different places at most ``radius_km`` apart along the
    surface of the earth (a sphere).

    Places are put into cubes with edges of that length, so near ones lie in the same or touching
    cubes: an equality join finds them, at the poles and the date line as elsewhere."""
    phi, theta = F.radians(lat), F.radians(lon)
    at = points.select(key, (EARTH_KM * F.cos(phi) * F.cos(theta)).alias("x"), (EARTH_KM * F.cos(phi) * F.sin(theta)).alias("y"),
                       (EARTH_KM * F.sin(phi)).alias("z"))
    cubes = [F.floor(F.col(c) / radius_km) for c in "xyz"]
    own = at.select(F.struct(*[c.alias(n) for c, n in zip(cubes, "abc", strict=True)]).alias("cube"), F.col(key).alias("neighbour"),
                    *[F.col(c).alias(f"{c}2") for c in "xyz"])
    around = at
    for cube, name in zip(cubes, "abc", strict=True):
        around = around.withColumn(name, F.explode(F.sequence(cube - 1, cube + 1)))
    around = around.withColumn("cube", F.struct("a", "b", "c"))
    straight = F.sqrt(sum((F.col(c) - F.col(f"{c}2")) ** 2 for c in "xyz"))
    along = 2 * EARTH_KM * F.asin(F.least(straight / (2 * EARTH_KM), F.lit(1.0)))
    return (around.join(own, "cube").where((F.col(key) != F.col("neighbour")) & (along <= radius_km))
            .select(key, "neighbour"))
