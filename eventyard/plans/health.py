"""A daily report on the raw inputs: what came, what is repeated and what is rejected."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COUNTS = ["received", "repeats", "rejected"]


def local_day(ts: str, hours: int = 8) -> Column:
    """The day (yyyyMMdd) of a UTC timestamp on clocks ``hours`` ahead."""
    return F.date_format(F.col(ts) + F.expr(f"INTERVAL {int(hours)} HOURS"), "yyyyMMdd")


def source_health(rows: DataFrame, rejects: DataFrame, day: Column) -> DataFrame:
    """``day, received, repeats, rejected`` of one input; ``day`` is read from its rows and
    from its rejects. Repeats are rows beyond the first of equal rows.

    Equal rows are found by 128 bits of hash, so texts stay out of the shuffle."""
    digest = [F.xxhash64(*rows.columns).alias("h1"), F.xxhash64(F.lit("second"), *rows.columns).alias("h2")]
    copies = rows.select(day.alias("day"), *digest).groupBy("day", "h1", "h2").agg(F.count("*").alias("n"))
    came = copies.groupBy("day").agg(F.sum("n").alias("received"), F.sum(F.col("n") - 1).alias("repeats"))
    refused = rejects.groupBy(day.alias("day")).agg(F.count("*").alias("rejected"))
    return came.withColumn("rejected", F.lit(0).cast("bigint")).unionByName(
        refused.select("day", F.lit(0).cast("bigint").alias("received"), F.lit(0).cast("bigint").alias("repeats"), "rejected"))


def input_health(sources: dict[str, tuple[DataFrame, DataFrame, Column]]) -> DataFrame:
    """One row per source and day that any source has. ``sources`` gives each one's rows,
    rejects and day; a source without rows on a day has zeros there, which shows a missing input."""
    counts = None
    for name, (rows, rejects, day) in sources.items():
        part = source_health(rows, rejects, day).select(F.lit(name).alias("source"), "day", *COUNTS)
        counts = part if counts is None else counts.unionByName(part)
    # One row per source and day: small, and read twice below.
    daily = counts.groupBy("source", "day").agg(*(F.sum(c).alias(c) for c in COUNTS))
    names = F.explode(F.array(*(F.lit(name) for name in sources))).alias("source")
    every = daily.groupBy("day").agg(F.count("*").alias("n")).select(names, "day", *(F.lit(0).cast("bigint").alias(c) for c in COUNTS))
    return daily.unionByName(every).groupBy("source", "day").agg(*(F.sum(c).alias(c) for c in COUNTS))
