"""Places close to each other: nearest neighbours and businesses listed twice.

Places lie on a sphere cut into cubes, so cells need no care at the poles or the
date line.  Everything within one cube's side of a place is in its own cube or the
26 around it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dinerec.session import materialize

EARTH_KM = 6371.0
NEIGHBOURS = 20
DISTANCE_DECIMALS = 6
# Side of the first cells searched, and how much larger each further round's are.
FIRST_CELL_KM = 0.2
CELL_GROWTH = 6

# Listings this close together, with at most one edit per so many characters of the longer name, are one place.
SAME_PLACE_KM = 0.5
CHARACTERS_PER_EDIT = 5


def located(items: DataFrame) -> DataFrame:
    """Rows of ``items`` with a latitude and longitude that exist."""
    return items.where(F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180))


def distance_km(a: str, b: str) -> Column:
    """Great-circle distance between the ``latitude`` and ``longitude`` of structs ``a`` and ``b``."""
    lat_a, lat_b = F.radians(f"{a}.latitude"), F.radians(f"{b}.latitude")
    turn = F.radians(F.col(f"{b}.longitude") - F.col(f"{a}.longitude"))
    half = F.pow(F.sin((lat_b - lat_a) / 2), 2) + F.cos(lat_a) * F.cos(lat_b) * F.pow(F.sin(turn / 2), 2)
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def _cell(side_km: float) -> list[Column]:
    """Numbers of the cube with this side that holds a place."""
    latitude, longitude = F.radians("latitude"), F.radians("longitude")
    point = (F.cos(latitude) * F.cos(longitude), F.cos(latitude) * F.sin(longitude), F.sin(latitude))
    return [F.floor(EARTH_KM * axis / side_km).alias(name) for axis, name in zip(point, "xyz", strict=True)]


def close_pairs(places: DataFrame, others: DataFrame, side_km: float) -> DataFrame:
    """``(place, other)`` structs of all pairs at most ``side_km`` apart, and some further ones.

    A place itself is not among its others.  Every place is repeated for 27 cubes, which
    a size estimate does not foresee, so the sides are merged and never broadcast.
    """
    around = F.explode(F.array(F.lit(-1), F.lit(0), F.lit(1)))
    asked = places.select(F.struct("*").alias("place"), *_cell(side_km))
    for axis in "xyz":
        asked = asked.withColumn("step", around).withColumn(axis, F.col(axis) + F.col("step")).drop("step")
    held = others.select(F.struct("*").alias("other"), *_cell(side_km))
    return asked.hint("merge").join(held, ["x", "y", "z"]).where("place.business_id != other.business_id").select("place", "other")


def nearest_places(places: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """``(business_id, neighbour_id, distance_km, rank)``: the ``k`` other places closest to each one.

    ``places`` needs business_id, latitude and longitude.  The search starts in small
    cells and only places whose ``k``-th neighbour might lie outside go on to larger
    ones, so crowded areas are never searched widely.  Equal distances go by id.
    """
    places = materialize(located(places).select("business_id", "latitude", "longitude"))
    order = Window.partitionBy("business_id").orderBy("rounded", "neighbour_id")
    found, left, side = [], places, FIRST_CELL_KM
    while True:
        distances = close_pairs(left, places, side).select(
            "place.business_id", F.col("other.business_id").alias("neighbour_id"), distance_km("place", "other").alias("distance_km")
        )
        best = (
            distances.withColumn("rounded", F.round("distance_km", DISTANCE_DECIMALS))
            .withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k)
            .groupBy("business_id")
            .agg(F.collect_list(F.struct("neighbour_id", "distance_km", "rank")).alias("near"), F.max("rounded").alias("reach"))
        )
        everything = side >= 2 * EARTH_KM  # the cells around a place hold the whole sphere
        certain = F.lit(everything) | F.coalesce((F.size("near") == k) & (F.col("reach") < side), F.lit(False))
        round_ = materialize(left.join(best, "business_id", "left").withColumn("certain", certain))
        found.append(round_.where("certain"))
        left = round_.where("NOT certain").select(places.columns)
        if everything or left.isEmpty():
            break
        side *= CELL_GROWTH
    return reduce(DataFrame.union, found).select("business_id", F.explode("near").alias("n")).select("business_id", "n.*")


def same_listings(items: DataFrame) -> DataFrame:
    """``(business_id, duplicate_id, edits, distance_m)``: pairs of listings that are probably one place.

    ``items`` needs business_id, name, latitude and longitude.  Names are compared
    without regard to case and extra white space; listings without one are in no pair.
    """
    name = F.trim(F.regexp_replace(F.lower("name"), r"(?U)\s+", " "))
    named = located(items).select("business_id", name.alias("name"), "latitude", "longitude").where("name != ''")
    longer = F.greatest(F.length("place.name"), F.length("other.name"))
    lengths_fit = CHARACTERS_PER_EDIT * F.abs(F.length("place.name") - F.length("other.name")) <= longer
    pairs = close_pairs(named, named, SAME_PLACE_KM).where(F.col("place.business_id") < F.col("other.business_id")).where(lengths_fit)
    return (
        pairs.withColumn("distance_m", 1000 * distance_km("place", "other"))
        .where(F.col("distance_m") <= 1000 * SAME_PLACE_KM)
        .withColumn("edits", F.levenshtein("place.name", "other.name"))
        .where(CHARACTERS_PER_EDIT * F.col("edits") <= longer)
        .select("place.business_id", F.col("other.business_id").alias("duplicate_id"), "edits", "distance_m")
    )
