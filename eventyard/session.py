"""Run-time settings, work folders and the raw-table loader.

Every job calls :func:`prepare` first. It pins the settings the jobs rely on
(UTC session time, legacy charsets for GBK input, adaptive execution with skew
handling) so results do not depend on how the caller built the session.

Intermediate and output data goes below the shared folder the cluster names in
``spark.checkpoint.dir``. Only when that is unset and Spark runs in local mode
(tests, a laptop) does :func:`work_dir` make a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job needs; they are session-scoped SQL settings.
JOB_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # GBK and other non-standard charsets for decode(); bad bytes are replaced
    # instead of failing the task.
    "spark.sql.legacy.javaCharsets": "true",
    "spark.sql.legacy.codingErrorAction": "true",
    # Client JSON sometimes repeats a key; the last one wins.
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Partition values such as hour='01' must stay text.
    "spark.sql.sources.partitionColumnTypeInference.enabled": "false",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


# Defaults applied only when the session has not chosen otherwise. All-time
# keyed stream state grows with the number of clients and endpoints, so it is
# kept in RocksDB (on local disk, checkpointed incrementally) rather than in
# executor memory. A checkpoint keeps the provider it was started with.
DEFAULT_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Shuffled data one task gets when small partitions are merged. Narrow rows take
    # about 17 times their compressed size while a join sorts them, so Spark's 64 MB
    # would need more than 1 GB of memory in each task.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Apply :data:`JOB_SETTINGS` (and unset :data:`DEFAULT_SETTINGS`) to the
    session and return it."""
    for key, value in JOB_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    for key, value in DEFAULT_SETTINGS.items():
        if not spark.conf.get(key, None):
            spark.conf.set(key, value)
    return spark


_local_work_dir: dict[int, str] = {}


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints, snapshots and job outputs.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder). When
    neither is set, a local-mode session gets a private temporary folder, which
    also becomes its checkpoint folder; any other session must configure one.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir") or spark.conf.get(
        "spark.checkpoint.dir", None
    )
    if configured:
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder every executor can reach"
        )
    key = id(sc)
    if key not in _local_work_dir:
        _local_work_dir[key] = tempfile.mkdtemp(prefix="eventyard-")
        sc.setCheckpointDir(_local_work_dir[key])
    return _local_work_dir[key]


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path below :func:`work_dir` for one run of a job."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread a CPU-heavy step over the cluster when the scan gives too few tasks.

    Large inputs already arrive in many splits and pass through untouched; a
    small input held in one file is dealt round-robin so parsing uses every
    core. Streaming frames are returned as they are.
    """
    if df.isStreaming:
        return df
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def quarantine(rejects: DataFrame, name: str) -> str:
    """Keep rejected input apart: write it to a new folder and return the path."""
    path = fresh_dir(rejects.sparkSession, f"{name}-rejects")
    rejects.write.parquet(path)
    return path
