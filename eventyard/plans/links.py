"""Groups of devices that share user accounts, directly or through other devices.

Linked devices form a graph. Its connected parts are found by joining and aggregating edges
in turns: every device is tied to the smallest device near it until each group is a star
around its smallest member. The number of turns grows with the logarithm of the longest chain,
not with its length, and no group is ever gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventyard.session import fresh_dir

# Placeholders that many devices report as their id; they say nothing about who uses them.
SHARED_DEVICES = ["", "null", "00000000-0000-0000-0000-000000000000"]
NO_USER = ["", "null"]


def _written(df: DataFrame, name: str) -> DataFrame:
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _tie_larger(edges: DataFrame) -> DataFrame:
    """Tie the larger neighbours of every node to the smallest node near it."""
    near = edges.union(edges.select("low", "node")).toDF("node", "other")
    lowest = near.groupBy("node").agg(F.min("other").alias("low")).select("node", F.least("node", "low").alias("low"))
    return near.where("other > node").join(lowest, "node").select(F.col("other").alias("node"), "low").distinct()


def _tie_smaller(edges: DataFrame) -> DataFrame:
    """Tie every node and its smaller neighbours to the smallest of them."""
    lowest = edges.groupBy("node").agg(F.min("low").alias("lowest"))
    smaller = edges.join(lowest, "node").where("low > lowest").select(F.col("low").alias("node"), F.col("lowest").alias("low"))
    return smaller.union(lowest).distinct()


def smallest_members(edges: DataFrame) -> DataFrame:
    """``node, low`` pairs with ``low < node`` -> each node with the smallest node that a chain
    of pairs leads to. Smallest members themselves have no row.

    Each turn is written to the shared folder, so a lost executor repeats only its own tasks."""
    edges, before = _written(edges.distinct(), "links"), None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "low"))).first()
        if state == before:
            return edges
        before, edges = state, _written(_tie_smaller(_tie_larger(edges)), "links")


def linked_devices(activity: DataFrame) -> DataFrame:
    """Every device of the activity with its group: ``dvid, group_id, devices, users``.

    ``group_id`` is the group's smallest device in code-point order, ``devices`` and ``users``
    count its devices and the accounts that link them. A device without links, and each of
    :data:`SHARED_DEVICES`, is a group of its own."""
    pairs = activity.where(~F.col("dvid").isin(SHARED_DEVICES) & ~F.col("uid").isin(NO_USER)).select("dvid", "uid").distinct()
    pairs = _written(pairs, "device-users")
    users = pairs.groupBy("uid").agg(F.min("dvid").alias("low"))
    # A star per account links its devices with one edge each.
    edges = pairs.join(users, "uid").where("dvid > low").select(F.col("dvid").alias("node"), "low")
    groups = smallest_members(edges).withColumnsRenamed({"node": "dvid", "low": "group_id"})
    devices = activity.select("dvid").distinct().join(groups, "dvid", "left").withColumn("group_id", F.coalesce("group_id", "dvid"))
    # All devices of an account are in one group, so one of them tells which.
    owned = users.join(groups, F.col("low") == F.col("dvid"), "left").groupBy(
        F.coalesce("group_id", "low").alias("group_id")).agg(F.count("*").alias("users"))
    sizes = devices.groupBy("group_id").agg(F.count("*").alias("devices")).join(owned, "group_id", "left").fillna(0, ["users"])
    return devices.join(sizes, "group_id").select("dvid", "group_id", "devices", "users")
