"""Shared settings and table hand-over of the operators in this package."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventyard.session import fresh_dir, prepare

#: Rows per Arrow batch. Texts can be long, so batches are smaller than Spark's default.
BATCH_ROWS = 1000


def prepare_text(spark: SparkSession) -> SparkSession:
    prepare(spark).conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
    return spark


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    Later steps then start from files that every executor reaches, so a lost
    executor repeats only its own tasks and no step is computed twice.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def training_row(doc_id="doc_id"):
    """True for rows a model may learn labels from: CRC-32 of the id's text,
    modulo 4, is not 2. The rest are held out. A null id is never learnt from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 != 2, F.lit(False))


def held_out(doc_id="doc_id"):
    """True for ids kept out of training; false for a null id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, limit: int) -> DataFrame:
    """At most ``limit`` labelled training documents, chosen by a hash of the id.

    The ids are picked from the narrow label table; having a known bound, they
    are broadcast, so the texts of all other documents are never moved. A label
    that repeats for one id counts once, by its smallest value, and so does a document, by
    its text of smallest hash. Columns of the result: those of ``documents`` and ``label``.
    """
    chosen = (
        labels.where(F.col(label).isNotNull() & training_row())
        .groupBy("doc_id").agg(F.min(label).alias("__label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
        .withColumnRenamed("doc_id", "__id")
    )
    documents = documents.drop(label)
    found = documents.join(F.broadcast(chosen), F.col("doc_id") == F.col("__id")).withColumnRenamed("__label", label)
    one = F.min_by(F.struct(*documents.columns, label), F.struct(F.xxhash64("text"), "text"))
    return found.groupBy("__id").agg(one.alias("one")).select("one.*")
