"""Functions registered for SQL and per-partition transforms."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


def register_sql_function(spark: SparkSession, name: str, parameters: str, returns: str, body: str) -> str:
    """Register ``name(parameters) -> returns`` for SQL, for this session, with an SQL
    expression as its body. Spark puts the body in the caller's place, so it runs in
    generated code like any other expression, without Python workers."""
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({parameters}) RETURNS {returns} RETURN {body}")
    return name


def register_string_length(spark: SparkSession, name: str = "stringLength") -> str:
    """Register ``name(string) -> int``, the length in code points."""
    return register_sql_function(spark, name, "s STRING", "INT", "length(s)")


def register_utf16_length(spark: SparkSession, name: str = "stringLengthUtf16") -> str:
    """Register ``name(string) -> int``, the length in UTF-16 units (the legacy Java count)."""
    return register_sql_function(spark, name, "s STRING", "INT", "CAST(octet_length(encode(s, 'UTF-16BE')) DIV 2 AS INT)")


def map_partitions(df: DataFrame, setup: Callable[[], object],
                   transform: Callable[[object, pa.RecordBatch], pa.RecordBatch],
                   schema: str) -> DataFrame:
    """Transform Arrow batches a partition at a time; ``setup`` runs once per
    partition and its result is passed to every batch of that partition."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = setup()
        for batch in batches:
            yield transform(state, batch)
    return df.mapInArrow(run, schema)


def foreach_partition(df: DataFrame, open_sink: Callable[[int], object],
                      write: Callable[[object, list], None],
                      close: Callable[[object], None], batch_size: int = 500) -> None:
    """Send rows to an external sink: one connection per partition, rows in
    batches of ``batch_size``."""
    def run(rows):
        from pyspark import TaskContext

        ctx = TaskContext.get()
        conn = open_sink(ctx.partitionId() if ctx else 0)
        try:
            buf = []
            for r in rows:
                buf.append(r)
                if len(buf) >= batch_size:
                    write(conn, buf)
                    buf = []
            if buf:
                write(conn, buf)
        finally:
            close(conn)
    df.foreachPartition(run)
