"""Offers for single users: their best-fitting deals and the merchants near them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealsmith.config import checkpoint_root
from dealsmith.operators.affinity import affinity_scores
from dealsmith.operators.cleaning import to_double
from dealsmith.operators.search import offers
from dealsmith.operators.versions import current_deals, top_n_per_partition

EARTH_RADIUS_KM = 6371.0
# The finest grid cells are about 200 m wide.
FINEST_LEVEL = 16


def personal_offers(interactions: DataFrame, flat: DataFrame, n: int = 10) -> DataFrame:
    """Each user's ``n`` best deals: highest affinity to the category first, then the best discount.

    Only the ``n`` best deals of a category can enter anyone's feed, so users meet a table of
    ``n`` rows per category, never the whole catalogue.
    """
    best_first = [("discount_percentage", "desc"), ("price", "asc"), ("id", "asc")]
    deals = offers(flat).where(F.col("sub_category").isNotNull())
    best = top_n_per_partition(deals, ["sub_category"], best_first, n).select(
        "id", F.col("sub_category").alias("category"), "discount_percentage", "price"
    )
    fitting = affinity_scores(interactions).join(best, "category")
    feed = top_n_per_partition(fitting, ["user_name"], [("score", "desc"), *best_first], n)
    return feed.select("user_name", "rank", "id", "category", "score", "discount_percentage", "price")


def valid_place(latitude: Column, longitude: Column) -> Column:
    return latitude.between(-90, 90) & longitude.between(-180, 180)


def distance_km(lat1: str, lon1: str, lat2: str, lon2: str) -> Column:
    """Great-circle distance by the haversine formula."""
    a, b = F.radians(lat1), F.radians(lat2)
    across = F.radians(F.col(lon2) - F.col(lon1))
    h = F.pow(F.sin((b - a) / 2), 2) + F.cos(a) * F.cos(b) * F.pow(F.sin(across / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def grid_cell(latitude: str, longitude: str, level: Column) -> list[Column]:
    """The cell of a place in a cubic grid around the unit sphere, with edges of ``2 / 2**level``.

    Cells of the solid grid are alike everywhere, with no seam at the date line or the poles.
    """
    lat, lon = F.radians(latitude), F.radians(longitude)
    axes = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    return [F.floor((v + 1) / 2 * F.pow(F.lit(2.0), level)).alias(axis) for axis, v in axes.items()]


def nearest_merchants(users: DataFrame, flat: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` merchants with current deals nearest to each user, however far away.

    Users are reduced to their distinct places.  If a place's own grid cell holds ``n`` merchants,
    its nearest ``n`` are no further than the cell's diagonal, which is less than one edge of the
    next coarser grid.  So each place takes its finest such cell and meets only the merchants in
    the coarser cell around it and that cell's neighbours.
    """
    checkpoint_root(flat.sparkSession)
    deals = current_deals(flat, ["id", "merchant_id", "merchant_latitude", "merchant_longitude"]).select(
        "merchant_id", to_double(F.col("merchant_latitude")).alias("m_lat"), to_double(F.col("merchant_longitude")).alias("m_lon")
    )
    located = deals.where((F.col("merchant_id") != 0) & valid_place(F.col("m_lat"), F.col("m_lon")))
    branches = located.groupBy("merchant_id", "m_lat", "m_lon").agg(F.count(F.lit(1)).alias("deals")).checkpoint()
    # At one spot all merchants are equally far, so only the n smallest ids there can be among the nearest.
    spots = top_n_per_partition(branches, ["m_lat", "m_lon"], [("merchant_id", "asc")], n)
    people = users.where(valid_place(F.col("latitude"), F.col("longitude")))
    places = people.select("latitude", "longitude").distinct()

    cell = ["level", "x", "y", "z"]
    levels = F.explode(F.sequence(F.lit(0), F.lit(FINEST_LEVEL))).alias("level")
    gridded = spots.select("merchant_id", "m_lat", "m_lon", levels).select(
        "*", *grid_cell("m_lat", "m_lon", F.col("level"))
    )
    filled = gridded.select("merchant_id", *cell).distinct().groupBy(*cell).count().where(F.col("count") >= n)
    own_cells = places.select("*", levels).select("*", *grid_cell("latitude", "longitude", F.col("level")))
    searched = (
        own_cells.join(filled.withColumn("full", F.lit(True)), cell, "left")
        .groupBy("latitude", "longitude")
        .agg(F.greatest(F.max(F.when(F.col("full"), F.col("level"))) - 1, F.lit(0)).alias("level"))
        .select("*", *grid_cell("latitude", "longitude", F.col("level")))
    )
    for axis in ("x", "y", "z"):
        around = F.explode(F.sequence(F.col(axis) - 1, F.col(axis) + 1))
        searched = searched.withColumn(axis, around)

    distances = (
        searched.join(gridded, cell)
        .groupBy("latitude", "longitude", "merchant_id")
        .agg(F.min(distance_km("latitude", "longitude", "m_lat", "m_lon")).alias("distance_km"))
    )
    nearest = top_n_per_partition(distances, ["latitude", "longitude"], [("distance_km", "asc"), ("merchant_id", "asc")], n)
    sizes = branches.groupBy("merchant_id").agg(F.sum("deals").alias("deals"))
    return people.join(nearest.join(sizes, "merchant_id"), ["latitude", "longitude"]).select(
        "time_of_creation", "rank", "merchant_id", "distance_km", "deals"
    )
