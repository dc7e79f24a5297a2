"""Nearest neighbours on the globe."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewell.session import pinned

RADIUS_M = 6_371_000
SIDES = [1e-5 * 8 ** i for i in range(7)]  # of the cubes, by round: from 64 m to beyond the sphere's diameter


NEAR = "struct<distance_m:double,first:string>"


def on_globe(coord: Column) -> Column:
    """Whether ``coord`` is exactly a longitude and a latitude in degrees."""
    return F.coalesce((F.size(coord) == 2) & F.get(coord, F.lit(0)).between(-180, 180) & F.get(coord, F.lit(1)).between(-90, 90), F.lit(False))


def great_circle_m(lon_a: Column, lat_a: Column, lon_b: Column, lat_b: Column) -> Column:
    """Distance along the great circle in metres, exact for near places too."""
    half = F.sin(F.radians(lat_b - lat_a) / 2) ** 2 + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * F.sin(F.radians(lon_b - lon_a) / 2) ** 2
    return 2 * RADIUS_M * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def nearest_in_group(places: DataFrame) -> DataFrame:
    """(id, group, nearest, distance_m): for each place the nearest other one of its group, ties by smallest id.

    ``places``: id, group, lon, lat. Places are points of a unit sphere, cut into cubes. A point looks only
    into its own and the 26 cubes around: what it finds within a cube's side is the nearest. Cubes grow from
    round to round, and only points without a find go on, so crowded areas are done while cubes are small.
    Places at the same spot are one point; its members are each other's nearest.
    """
    spots = (places.groupBy("group", "lon", "lat")
             .agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n")))
    spots = pinned(spots.withColumns({
        "x": F.cos(F.radians("lat")) * F.cos(F.radians("lon")), "y": F.cos(F.radians("lat")) * F.sin(F.radians("lon")), "z": F.sin(F.radians("lat"))}))
    second = (places.join(pinned(spots.where("n > 1").select("group", "lon", "lat", "first")), ["group", "lon", "lat"]).where("id != first")
              .groupBy("group", "lon", "lat").agg(F.min("id").alias("second")))
    open_spots, found = pinned(spots.where("n = 1")), spots.select("group", "first", F.lit(None).cast(NEAR).alias("near")).limit(0)
    for side in SIDES:
        if open_spots.isEmpty():
            break
        cell = [F.floor(F.col(c) / side).cast("long").alias(f"c{c}") for c in "xyz"]
        around = [F.explode(F.sequence(F.col(f"c{c}") - 1, F.col(f"c{c}") + 1)).alias(f"c{c}") for c in "xyz"]
        asked = open_spots.select("group", F.struct("first", "lon", "lat", "x", "y", "z").alias("a"), *cell)
        for i, c in enumerate("xyz"):
            asked = asked.select("group", "a", *[f"c{o}" for o in "xyz" if o != c], around[i])
        there = spots.select("group", F.struct("first", "lon", "lat", "x", "y", "z").alias("b"), *cell)
        chord = F.sqrt(sum(((F.col(f"a.{c}") - F.col(f"b.{c}")) ** 2 for c in "xyz"), F.lit(0.0)))
        distance = great_circle_m(F.col("a.lon"), F.col("a.lat"), F.col("b.lon"), F.col("b.lat"))
        near = pinned(asked.join(there, ["group", "cx", "cy", "cz"]).where((F.col("a.first") != F.col("b.first")) & (chord <= side))
                      .groupBy("group", F.col("a.first").alias("first")).agg(F.min(F.struct(distance.alias("distance_m"), "b.first")).alias("near")))
        found = found.union(near)
        open_spots = pinned(open_spots.join(near, ["group", "first"], "left_anti"))
    rows = (places.join(spots.select("group", "lon", "lat", "first", "n"), ["group", "lon", "lat"])
            .join(second, ["group", "lon", "lat"], "left").join(found, ["group", "first"], "left"))
    other = F.when(F.col("n") == 1, F.col("near.first")).when(F.col("id") == F.col("first"), F.col("second")).otherwise(F.col("first"))
    return rows.select("id", "group", other.alias("nearest"), F.when(F.col("n") > 1, F.lit(0.0)).otherwise(F.col("near.distance_m")).alias("distance_m"))
