"""For every failed web request, when the same client next got through to the same endpoint.

Each micro-batch of the stream writes the recoveries that are now known and the requests that may
still match, each in a folder of its own made from that of the micro-batch before. So a restart
carries on, and a replayed micro-batch replaces its own files only. Lines may arrive late: a failure
is put out once no success that counts for it can arrive any more, and a success is given up once no
failure can. So what is kept follows the last hours, not the length of the log.

Requests are matched per client, endpoint and hour of the request time, in order of the partition
and one group after the other. So even a client that sends a large share of all requests never
gathers more than two hours of one endpoint: a success goes to its own hour and to the one before,
whose failures it may end.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventyard.session import fresh_dir
from eventyard.streaming import core

REQUEST_SCHEMA = "ip string, endpoint string, response_code int, ts timestamp, arrived_at timestamp"
RECOVERY_SCHEMA = "ip string, endpoint string, response_code int, failed_at timestamp, recovered_at timestamp"
#: Requests that may still match, with their times in microseconds.
WAITING_SCHEMA = "ip string, endpoint string, response_code int, at bigint, arrived bigint"
HOUR_MS = 3_600_000


def first_recovery(failed_at: int, arrived: int, successes: list[tuple[int, int]], within: int, apart: int) -> int | None:
    """The earliest of ``successes`` (request time, arrival; sorted) after ``failed_at`` by at most
    ``within`` that arrived at most ``apart`` before or after the failure."""
    for i in range(bisect_right(successes, (failed_at, float("inf"))), len(successes)):
        at, came = successes[i]
        if at > failed_at + within:
            break
        if abs(came - arrived) <= apart:
            return at
    return None


def _match(parts: Iterator[pd.DataFrame], within: int, apart: int) -> Iterator[pd.DataFrame]:
    """Recoveries of requests that come group by group, in each the successes first and by time."""
    columns = ["ip", "endpoint", "hour", "response_code", "at", "arrived"]
    group, successes = None, []
    for part in parts:
        found = []
        for key, requests in groupby(zip(*(part[c].tolist() for c in columns)), key=itemgetter(0, 1, 2)):
            if key != group:
                group, successes = key, []
            for ip, endpoint, _, code, at, arrived in requests:
                if code < 500:
                    successes.append((at, arrived))
                else:
                    found.append((ip, endpoint, code, at, first_recovery(at, arrived, successes, within, apart)))
        out = pd.DataFrame(found, columns=["ip", "endpoint", "response_code", "failed", "recovered"])
        yield out.astype({"recovered": "Int64"})


def failed_request_recoveries(requests: DataFrame, known: Column, within_ms: int = HOUR_MS, apart_ms: int = 2 * HOUR_MS) -> DataFrame:
    """The failures (status 500 to 599) among ``requests`` that are ``known``, with the time of the first
    success (200 to 299) of the same client and endpoint after it, null if there is none within ``within_ms``.

    Only successes that arrived within ``apart_ms`` of the failure count."""
    failed = F.col("response_code") >= 500
    hour = F.floor(F.col("at") / (within_ms * 1000))
    hours = F.when(failed, F.array(hour)).otherwise(F.array(hour - 1, hour))
    group = ["ip", "endpoint", "hour"]
    in_order = requests.where(~failed | known).withColumn("hour", F.explode(hours)).repartition(*group).sortWithinPartitions(
        *group, failed, "at", "arrived")
    found = in_order.mapInPandas(partial(_match, within=within_ms * 1000, apart=apart_ms * 1000),
                                 "ip string, endpoint string, response_code int, failed bigint, recovered bigint")
    return found.select("ip", "endpoint", "response_code", F.timestamp_micros("failed").alias("failed_at"),
                        F.timestamp_micros("recovered").alias("recovered_at"))


def with_end_marks(spark: SparkSession, logs: DataFrame, root: str) -> DataFrame:
    """A stream of parsed logs that can be declared ended by a row in a folder below ``root``."""
    return core.with_end_marks(spark, logs, REQUEST_SCHEMA, root)


def follow(logs: DataFrame, root: str, within_ms: int = HOUR_MS, apart_ms: int = 2 * HOUR_MS, delay_ms: int = HOUR_MS) -> None:
    """Take in what the stream holds now; a later call with the same ``root`` carries on.

    ``logs`` may come out of order by ``delay_ms`` of arrival time."""
    spark, code = logs.sparkSession, F.col("response_code")

    def keep(frame: DataFrame, name: str, batch_id: int) -> DataFrame:
        frame.write.mode("overwrite").parquet(f"{root}/{name}/batch={batch_id}")
        return spark.read.schema(frame.schema).parquet(f"{root}/{name}/batch={batch_id}")

    def match(batch: DataFrame, batch_id: int) -> None:
        requests = keep(batch.where(code.between(500, 599) | code.between(200, 299)).select(
            "ip", "endpoint", "response_code", F.unix_micros("ts").alias("at"), F.unix_micros("arrived_at").alias("arrived")), "new", batch_id)
        if batch_id:
            requests = requests.unionByName(spark.read.schema(WAITING_SCHEMA).parquet(f"{root}/waiting/batch={batch_id - 1}"))
        # Nothing that arrived before this time comes any more.
        complete = F.lit((requests.agg(F.max("arrived")).first()[0] or 0) - delay_ms * 1000)
        known = F.col("arrived") + apart_ms * 1000 < complete
        keep(failed_request_recoveries(requests, known, within_ms, apart_ms), "out", batch_id)
        # A success may still end failures that are waiting and arrived as much later.
        keep(requests.where(F.when(code >= 500, ~known).otherwise(F.col("arrived") + 2 * apart_ms * 1000 >= complete)), "waiting", batch_id)

    core.run(logs.writeStream.foreachBatch(match), f"{root}/checkpoint")


def all_recoveries(spark: SparkSession, logs: DataFrame, root: str | None = None) -> DataFrame:
    """Run a stream of parsed logs until it is drained, declare it ended, and return all failures.

    The end is a row that arrives after all others, so that the failures still waiting come out
    too. A log that goes on is only followed."""
    root = root or fresh_dir(spark, "recoveries")
    stream = with_end_marks(spark, logs, root)
    follow(stream, root)
    end = core.END_OF_STREAM
    core.mark_end(spark.range(1).selectExpr("'' AS ip", "'' AS endpoint", "200 AS response_code", f"{end} AS ts", f"{end} AS arrived_at"), root)
    follow(stream, root)
    return spark.read.schema(RECOVERY_SCHEMA).parquet(f"{root}/out/batch=*")
