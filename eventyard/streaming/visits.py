"""Visits of web clients, closed after a silence: session windows kept as stream state.

A visit of a client goes on until its next request comes more than the gap later. The state
holds the open visits only. Requests may come late and out of order by as much as the watermark
allows; they extend, join or open visits. Once the watermark has passed a visit's end by the gap,
it is put out and leaves the state, so memory follows the clients of the last hours, not all that
ever came.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventyard.streaming import core

REQUEST_SCHEMA = "ip string, arrived_at timestamp, content_size bigint"
VISIT_SCHEMA = "ip string, visit_start timestamp, visit_end timestamp, requests bigint, bytes bigint"
GAP_SECONDS = 1800


def closed_visits(logs: DataFrame, gap_seconds: int = GAP_SECONDS, delay: str = "1 hour") -> DataFrame:
    """A stream of visits that are over, from a stream of parsed logs, by arrival time."""
    # A request exactly the gap after the last one continues the visit, also if it comes as late as may be.
    requests = logs.withWatermark("arrived_at", f"{delay} 1 millisecond").withColumn("at", F.col("arrived_at"))
    visits = requests.groupBy("ip", F.session_window("arrived_at", f"{gap_seconds} seconds")).agg(
        F.min("at").alias("visit_start"), F.max("at").alias("visit_end"), F.count(F.lit(1)).alias("requests"), F.sum("content_size").alias("bytes"))
    return visits.drop("session_window")


def follow(logs: DataFrame, root: str, gap_seconds: int = GAP_SECONDS) -> None:
    """Take in what the stream holds now; a later call with the same ``root`` carries on."""
    writer = closed_visits(logs, gap_seconds).writeStream.outputMode("append").format("parquet").option("path", f"{root}/out")
    core.run(writer, f"{root}/checkpoint")


def visits_of_log(spark: SparkSession, logs: DataFrame, root: str, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Run a stream of parsed logs until it is drained, declare it ended, and return all visits.

    ``closed`` tells those that ended in silence from those that were still open at the end."""
    stream = core.with_end_marks(spark, logs, REQUEST_SCHEMA, root)
    follow(stream, root, gap_seconds)
    core.mark_end(spark.range(1).selectExpr("'' AS ip", f"{core.END_OF_STREAM} AS arrived_at", "0L AS content_size"), root)
    follow(stream, root, gap_seconds)
    visits = spark.read.schema(VISIT_SCHEMA).parquet(f"{root}/out")
    latest = visits.select(F.max("visit_end")).scalar()
    return visits.withColumn("closed", F.col("visit_end") < latest - F.expr(f"INTERVAL {int(gap_seconds)} SECONDS"))


def all_visits(logs: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """All visits of a table of parsed logs, the last ones included."""
    in_order = Window.partitionBy("ip").orderBy("arrived_at")
    moments = logs.groupBy("ip", "arrived_at").agg(F.count("*").alias("n"), F.sum("content_size").alias("size"))
    silence = F.unix_millis("arrived_at") - F.unix_millis(F.lag("arrived_at").over(in_order))
    opens = F.coalesce(silence > gap_seconds * 1000, F.lit(True)).cast("int")
    numbered = moments.withColumn("opens", opens).withColumn("visit", F.sum("opens").over(in_order))
    return numbered.groupBy("ip", "visit").agg(
        F.min("arrived_at").alias("visit_start"), F.max("arrived_at").alias("visit_end"),
        F.sum("n").alias("requests"), F.sum("size").alias("bytes")).drop("visit")
