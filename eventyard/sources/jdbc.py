"""Database tables through Spark's JDBC source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(spark: SparkSession, url: str, table: str, column: str | None = None,
              lower: int | None = None, upper: int | None = None, partitions: int = 8,
              properties: dict | None = None) -> DataFrame:
    """Read a table; with ``column`` and bounds it is read in parallel ranges."""
    props = dict(properties or {})
    if column is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(url, table, column=column, lowerBound=lower, upperBound=upper,
                           numPartitions=partitions, properties=props)


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "append", batch_size: int = 1000,
               properties: dict | None = None) -> None:
    """Append rows over one connection per partition, in batched inserts."""
    props = dict(properties or {})
    props.setdefault("batchsize", str(batch_size))
    df.write.jdbc(url, table, mode=mode, properties=props)


def replace_day(df: DataFrame, url: str, table: str, day_column: str, day: int,
                properties: dict | None = None) -> None:
    """Make a rerun of one day idempotent: delete that day's rows, then append.

    The delete runs through the source's session-init statement of a one-row
    read, so no client library is needed in Python."""
    props = dict(properties or {})
    props["sessionInitStatement"] = f"DELETE FROM {table} WHERE {day_column} = {int(day)}"
    df.sparkSession.read.jdbc(url, f"(SELECT 1 AS one FROM {table} WHERE 1 = 0) t",
                              properties=props).collect()
    write_jdbc(df, url, table, properties=properties)
