"""The log analyzer: after every arrival batch a report of all-time figures beside those
of the last 30 seconds.

Each micro-batch of the stream writes partial counts per arrival time (panes), the running
totals after it and the panes that the next window may still need, each in a folder of its
own made from that of the micro-batch before. So old log rows are never read again, totals
and windows survive a restart, and a replayed micro-batch replaces its own files only. Panes
add up: an arrival batch that is cut in two counts whole, and its later report replaces the
earlier one. If rows come in behind the latest arrival time, the reports from there on are
made again from all panes.

Running counts only grow. So a value can only be among the first ``k`` at some time if it was
there before, or is among the first ``k`` of those that changed at that time. These few are
followed through each hour in order, from the leaders at the end of the hours before; these are
found in the same way from the leaders of each day.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventyard.plans import weblogs as wl
from eventyard.streaming import core

PANE_SCHEMA = "arrived_at timestamp, section string, value string, cnt bigint, total bigint, min_size bigint, max_size bigint"
PANE = ["arrived_at", "section", "value"]
#: Ranked sections: how many values a list holds, and the count a value must exceed.
LISTS = {"endpoints": (wl.TOP_ENDPOINTS, 0), "ips": (wl.FREQUENT_LIMIT, wl.FREQUENT_THRESHOLD)}


def panes(logs: DataFrame) -> DataFrame:
    """Partial figures of parsed log rows per arrival time, section and value."""
    parts = {"sizes": F.lit(""), "codes": F.col("response_code").cast("string"), "endpoints": F.col("endpoint"), "ips": F.col("ip")}
    part = F.explode(F.array(*(F.struct(F.lit(s).alias("section"), v.alias("value")) for s, v in parts.items())))
    return logs.select("arrived_at", "content_size", part.alias("p")).select("arrived_at", "content_size", "p.*").groupBy(*PANE).agg(*wl.size_aggregates())


def _ranked(counts: DataFrame, by: list[str]) -> DataFrame:
    """The lists of ``LISTS`` per group of ``by``, with ``rank``."""
    lists = [wl.top_per_group(counts.where((F.col("section") == section) & (F.col("cnt") > least)), [*by, "section"],
                              [F.desc("cnt"), F.asc("value")], limit, "rank") for section, (limit, least) in LISTS.items()]
    return reduce(DataFrame.unionByName, lists)


def _follow(changes: pd.DataFrame, leaders: dict[str, int], step: str, limit: int) -> Iterator[tuple[object, dict[str, int]]]:
    """The leaders after each step of ``changes`` (``value, cnt`` and the step's column)."""
    for at, changed in changes.groupby(step, sort=True):
        changed = changed[changed["cnt"] > 0]
        leaders = {**leaders, **dict(zip(changed["value"], changed["cnt"]))}
        leaders = dict(sorted(leaders.items(), key=lambda lead: (-lead[1], lead[0]))[:limit])
        yield at, leaders


def _leaders(lists: pd.DataFrame) -> dict[str, int]:
    """The leaders in the one row of ``values`` and ``cnts`` of a group."""
    return dict(zip(lists["values"].iloc[0], lists["cnts"].iloc[0]))


def running_lists(running: DataFrame) -> DataFrame:
    """``arrived_at, section, rank, value``: the all-time lists at every arrival time of
    ``running`` (``PANE`` and the count so far of each value that changed then)."""
    day, hour = F.to_date("arrived_at").alias("day"), F.date_trunc("hour", "arrived_at").alias("hour")
    # Lists go on through times, hours and days without a change: each has an empty row.
    empty = [F.explode(F.lit(list(LISTS))).alias("section"), F.lit("").alias("value"), F.lit(0).cast("bigint").alias("cnt")]
    changed = _ranked(running, ["arrived_at"]).select(*PANE, "cnt").union(
        running.select("arrived_at").distinct().select("arrived_at", *empty)).withColumn("hour", hour)

    def ends(*step: Column) -> DataFrame:
        """The first values of each day or hour by their counts at its end."""
        names = running.select(*step).columns
        last = running.groupBy("section", *step, "value").agg(F.max("cnt").alias("cnt"))
        return _ranked(last, names).select("section", *names, "value", "cnt").union(
            running.select(*step).distinct().select("*", *empty).select("section", *names, "value", "cnt"))

    def before(changes: pd.DataFrame, leaders: dict[str, int], step: str) -> pd.DataFrame:
        section, out = changes["section"].iloc[0], []
        for at, after in _follow(changes, leaders, step, LISTS[section][0]):
            out.append((section, at, list(leaders), list(leaders.values())))
            leaders = after
        return pd.DataFrame(out, columns=["section", step, "values", "cnts"])

    def mornings(days: pd.DataFrame) -> pd.DataFrame:
        return before(days, {}, "day")

    def through_day(hours: pd.DataFrame, leaders: pd.DataFrame) -> pd.DataFrame:
        return before(hours, _leaders(leaders), "hour")

    def through_hour(changes: pd.DataFrame, leaders: pd.DataFrame) -> pd.DataFrame:
        section = changes["section"].iloc[0]
        steps = _follow(changes, _leaders(leaders), "arrived_at", LISTS[section][0])
        return pd.DataFrame([(at, section, list(best)) for at, best in steps], columns=["arrived_at", "section", "values"])

    lists = "values array<string>, cnts array<bigint>"
    at_days = ends(day).groupBy("section").applyInPandas(mornings, f"section string, day date, {lists}")
    at_hours = ends(day, hour).groupBy("section", "day").cogroup(at_days.groupBy("section", "day")).applyInPandas(
        through_day, f"section string, hour timestamp, {lists}")
    at_times = changed.groupBy("section", "hour").cogroup(at_hours.groupBy("section", "hour")).applyInPandas(
        through_hour, "arrived_at timestamp, section string, values array<string>")
    return at_times.select("arrived_at", "section", F.posexplode("values").alias("rank", "value")).withColumn("rank", F.col("rank") + 1)


def _items(figures: DataFrame, lists: DataFrame, name: str) -> DataFrame:
    """``batch_time, section, item`` and the value as text, called ``name``."""
    rows = ", ".join(f"'{item}', cast({column} as string)" for item, column in
                     (("count", "cnt"), ("avg", "avg_size"), ("min", "min_size"), ("max", "max_size")))
    time = F.col("arrived_at").alias("batch_time")
    sizes = wl.with_average(figures.where("section = 'sizes'")).select(time, "section", F.expr(f"stack(4, {rows}) as (item, {name})"))
    codes = figures.where("section = 'codes'").select(time, "section", F.col("value").alias("item"), F.col("cnt").cast("string").alias(name))
    ranks = lists.select(time, "section", F.col("rank").cast("string").alias("item"), F.col("value").alias(name))
    return sizes.unionByName(codes).unionByName(ranks)


def reports(steps: DataFrame, recent: DataFrame, since, window_seconds: int = 30) -> DataFrame:
    """``batch_time, section, item, all_time, last_window`` for every arrival time from ``since`` on.

    ``steps`` are panes that add up to all rows so far; those before ``since`` may be summed up
    under a later time than their own. ``recent`` holds all panes of the windows."""
    steps, recent = wl.merge_stats(steps, PANE), wl.merge_stats(recent, PANE)
    times = steps.where(F.col("arrived_at") >= since).select("arrived_at").distinct()
    # A status code stays in the report when it doesn't occur; there are at most 1,000.
    codes = [r["value"] for r in steps.where("section = 'codes'").select("value").distinct().collect()]
    unchanged = times.select("arrived_at", F.lit("codes").alias("section"), F.explode(F.lit(codes).cast("array<string>")).alias("value"),
                             F.lit(0).cast("bigint").alias("cnt"))
    so_far = Window.partitionBy("section", "value").orderBy("arrived_at")
    running = wl.merge_stats(steps.unionByName(unchanged, allowMissingColumns=True), PANE).select(*PANE, *(
        f(c).over(so_far).alias(c) for c, f in (("cnt", F.sum), ("total", F.sum), ("min_size", F.min), ("max_size", F.max))))
    all_time = _items(running.where("cnt > 0"), running_lists(running), "all_time").where(F.col("batch_time") >= since)

    # A pane lies in the windows of the arrival times up to 30 seconds later, which start in its own stretch or the next.
    stretch = F.floor(F.unix_seconds("arrived_at") / window_seconds)
    ends = times.select(F.col("arrived_at").alias("end"), stretch.alias("stretch"))
    spread = recent.withColumn("stretch", F.explode(F.array(stretch, stretch + 1)))
    inside = (F.col("arrived_at") <= F.col("end")) & (F.col("arrived_at") > F.col("end") - F.expr(f"INTERVAL {int(window_seconds)} SECONDS"))
    in_window = wl.merge_stats(spread.join(ends, "stretch").where(inside).withColumn("arrived_at", F.col("end")), PANE)
    window = _items(in_window, _ranked(in_window, ["arrived_at"]), "last_window")
    missing = F.when(F.col("section").isin(*LISTS), "-")
    return all_time.join(window, ["batch_time", "section", "item"], "left").withColumn("last_window", F.coalesce("last_window", missing))


def access_log_reports(spark: SparkSession, logs: DataFrame, root: str, window_seconds: int = 30) -> DataFrame:
    """Run the analyzer over a stream of parsed logs until the input is drained. Returns the
    reports of all arrival times, also those of earlier runs with the same ``root``."""
    def table(name: str, batch_id: int) -> DataFrame:
        return spark.read.schema(PANE_SCHEMA).parquet(f"{root}/{name}/batch={batch_id}")

    def keep(frame: DataFrame, name: str, batch_id: int) -> DataFrame:
        frame.select(*PANE, "cnt", "total", "min_size", "max_size").write.mode("overwrite").parquet(f"{root}/{name}/batch={batch_id}")
        return table(name, batch_id)

    def refresh(batch: DataFrame, batch_id: int) -> None:
        new = keep(panes(batch), "panes", batch_id)
        totals, recent = new, new
        if batch_id:
            totals, recent = (table(name, batch_id - 1).unionByName(new) for name in ("totals", "recent"))
        since, latest = new.agg(F.min("arrived_at")).first()[0], totals.agg(F.max("arrived_at")).first()[0]
        if latest is None:
            latest = since = pd.Timestamp(0)
        end, reach = F.lit(latest), F.expr(f"INTERVAL {int(window_seconds)} SECONDS")
        keep(wl.merge_stats(totals.withColumn("arrived_at", end), PANE), "totals", batch_id)
        keep(recent.where(F.col("arrived_at") > end - reach), "recent", batch_id)
        if since is None:  # no readable line: nothing to report
            since = pd.Timestamp.max
        elif batch_id and table("totals", batch_id - 1).where(F.col("arrived_at") > since).limit(1).count():
            totals = recent = core.read_batches(spark, f"{root}/panes", f"{PANE_SCHEMA}, batch bigint").drop("batch")
        reports(totals, recent, F.lit(since), window_seconds).write.mode("overwrite").parquet(f"{root}/report/batch={batch_id}")

    core.run(logs.writeStream.foreachBatch(refresh), f"{root}/checkpoint")
    made = core.read_batches(spark, f"{root}/report")
    newest = F.max("batch").over(Window.partitionBy("batch_time"))
    return made.withColumn("newest", newest).where("batch = newest").select("batch_time", "section", "item", "all_time", "last_window")


def access_log_report(spark: SparkSession, logs: DataFrame, root: str, window_seconds: int = 30) -> DataFrame:
    """The report after the last arrival batch: ``section, item, all_time, last_window``."""
    made = access_log_reports(spark, logs, root, window_seconds)
    return made.where(F.col("batch_time") == made.select(F.max("batch_time")).scalar()).drop("batch_time")
