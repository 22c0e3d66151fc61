"""The nearest neighbours of points on the globe.

Points are placed in a grid of cubes around the globe instead of one of degrees,
so the poles and the 180th meridian are places like any other.  A search looks
into the cubes next to its own.  It is done when enough neighbours lie nearer
than anything outside those cubes can; what is left goes on with cubes four times
as wide, until one covers the globe.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opinio.session import work_root

RADIUS_KM = 6371.0
WIDTHS_KM = tuple(0.25 * 4**i for i in range(9))
FEW_SITES = 50
SITE = ("latitude", "longitude")


def distance_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance of two places in degrees, rounded to a metre."""
    a, b = F.radians(lat1), F.radians(lat2)
    half = F.pow(F.sin((b - a) / 2), 2) + F.cos(a) * F.cos(b) * F.pow(F.sin((F.radians(lon2) - F.radians(lon1)) / 2), 2)
    return F.round(2 * RADIUS_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0)))), 3)


def _cube(width_km: float) -> list[Column]:
    lat, lon = F.radians("latitude"), F.radians("longitude")
    axes = (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    return [F.floor(a * RADIUS_KM / width_km).alias(name) for a, name in zip(axes, "xyz")]


def nearest_neighbours(points: DataFrame, key: str, carry: str, k: int = 5) -> DataFrame:
    """The ``k`` nearest other points of each point: key, rank, near_key, distance_km, own and near ``carry``.

    ``points`` has latitude and longitude in degrees and a unique ``key``; points
    off the scale or without a place are left out.  Equal distances are ordered
    by key.  Points that share a place are searched for once, and only the first
    ``k + 1`` keys of a place can be anybody's neighbours, so a place with very
    many points costs no more than another.
    """
    work_root(points.sparkSession)
    valid = points.where(F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)).select(
        *SITE, key, carry)
    by_key = Window.partitionBy(*SITE).orderBy(key)
    offered = (valid.withColumn("_n", F.row_number().over(by_key)).where(F.col("_n") <= k + 1)
               .groupBy(*SITE).agg(F.collect_list(F.struct(F.col(key).alias("key"), F.col(carry).alias("carry"))).alias("offers"))
               .checkpoint())

    open_sites, found = offered.select(*SITE), []
    for width in _widths(offered):
        whole = width == WIDTHS_KM[-1]
        nearest = _search(open_sites, offered, width, k + 1).checkpoint()
        done = F.lit(whole) | ((F.size("near") > k) & (F.element_at("near", -1)["km"] < width - 0.001))
        found.append(nearest.where(done))
        open_sites = nearest.where(~done).select(*SITE)
        if whole or open_sites.isEmpty():
            break
    near = reduce(DataFrame.unionByName, found)

    others = F.slice(F.filter("near", lambda n: n["key"] != F.col(key)), 1, k)
    return (valid.join(near, list(SITE)).select(key, F.col(carry).alias("_own"), F.posexplode(others).alias("_i", "_near"))
            .select(key, (F.col("_i") + 1).alias("rank"), F.col("_near.key").alias("near_key"),
                    F.col("_near.km").alias("distance_km"), F.col("_own").alias("own"), F.col("_near.carry").alias("near")))


def _widths(sites: DataFrame) -> list[float]:
    """Widths to search with, from the widest that puts only a few sites into any cube."""
    cubes = F.array(*[F.struct(F.lit(width).alias("width"), *_cube(width)) for width in WIDTHS_KM])
    busiest = (sites.select(F.explode(cubes).alias("cube")).groupBy("cube").count()
               .groupBy("cube.width").agg(F.max("count").alias("sites")))
    fitting = busiest.where(F.col("sites") <= FEW_SITES).agg(F.max("width")).first()[0] or WIDTHS_KM[0]
    return [width for width in WIDTHS_KM if width >= fitting]


def _search(sites: DataFrame, offered: DataFrame, width: float, n: int) -> DataFrame:
    """For each site the ``n`` nearest offers, in order, from the cubes of ``width`` kilometres around its own."""
    steps = F.array(*[F.lit(i) for i in (-1, 0, 1)])
    cubes = sites.select(*[F.col(c).alias(f"_{c}") for c in SITE], *_cube(width))
    for axis in "xyz":
        cubes = cubes.withColumn("_step", F.explode(steps)).withColumn(axis, F.col(axis) + F.col("_step"))
    km = distance_km(F.col("_latitude"), F.col("_longitude"), F.col("latitude"), F.col("longitude"))
    met = (cubes.join(offered.select(*SITE, "offers", *_cube(width)), ["x", "y", "z"])
           .select("_latitude", "_longitude", km.alias("km"), F.explode("offers").alias("offer")))
    order = Window.partitionBy("_latitude", "_longitude").orderBy("km", "offer.key")
    return (met.withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= n)
            .groupBy(F.col("_latitude").alias("latitude"), F.col("_longitude").alias("longitude"))
            .agg(F.array_sort(F.collect_list(F.struct("km", "offer.key", "offer.carry"))).alias("near")))
