"""Registered users: creation times from version-1 UUIDs and the member map."""

from __future__ import annotations

from pyspark.sql import DataFrame

from dealsmith.functions.times import uuid_time
from dealsmith.operators.versions import top_k


def user_join_times(users: DataFrame) -> DataFrame:
    """Each user's account creation time, read from the UUID that identifies the account."""
    return users.select("time_of_creation", uuid_time("time_of_creation").alias("joined"))


def user_locations(users: DataFrame, n: int = 100) -> DataFrame:
    """The first ``n`` users by name (exact code points), join time and id, with coordinates."""
    located = users.select(
        "full_name", "time_of_creation", uuid_time("time_of_creation").alias("joined"), "latitude", "longitude"
    )
    ranked = top_k(
        located, [("full_name", "asc"), ("joined", "asc"), ("time_of_creation", "asc")], n
    )
    return ranked.select("rank", "full_name", "joined", "latitude", "longitude")
