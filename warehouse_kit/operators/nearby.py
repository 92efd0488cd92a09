"""Counts of what lies within a distance on the globe."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def count_nearby(places: DataFrame, km: float) -> DataFrame:
    """Per place (``latitude, longitude, n_addresses``) the addresses and places at most ``km`` away, itself included.

    Places become points in space, where a great-circle distance is a straight one and neither the poles nor
    the 180th meridian are special.  Space is cut into cubes: a place is compared with those whose
    surroundings reach into its cube, so each pair meets once, and is counted as it is found.
    """
    reach = 2 * math.sin(km / EARTH_RADIUS_KM / 2)
    lat, lon = F.radians("latitude"), F.radians("longitude")
    axes = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    points = places.withColumns(axes)
    side, margin = 2 * reach, reach * (1 + 1e-6)

    def cube(axis: str, shift: float = 0.0):
        return F.floor((F.col(axis) + shift) / side)

    here = points.withColumns({f"c{a}": cube(a) for a in axes})
    around = points.select(F.col("n_addresses").alias("n"), *[F.col(a).alias(f"to_{a}") for a in axes])
    for a in axes:
        around = around.withColumn(f"c{a}", F.explode(F.sequence(cube(f"to_{a}", -margin), cube(f"to_{a}", margin))))
    apart = sum((F.col(a) - F.col(f"to_{a}")) * (F.col(a) - F.col(f"to_{a}")) for a in axes)
    near = here.join(around, [f"c{a}" for a in axes]).where(apart <= reach * reach)
    return near.groupBy("latitude", "longitude", "n_addresses").agg(
        F.sum("n").alias("n_nearby"), F.count(F.lit(1)).alias("n_places")
    )
