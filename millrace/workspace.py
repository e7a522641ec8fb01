"""Helpers for fault-tolerant intermediate storage, size estimation and task parallelism."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Spark assigns each scan task at least _SCAN_TASK_BYTES of stored data. Parsing _PARSE_TASK_BYTES
# of compressed documents already takes longer than starting another task and writing its files.
_SCAN_TASK_BYTES = 4 * 2**20
_PARSE_TASK_BYTES = 512 * 2**10


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; only a local session may leave it unset."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="millrace-"))
    return sc.getCheckpointDir()


def make_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, split_by: str | None = None) -> DataFrame:
    """Write ``df`` to the checkpoint directory as Parquet and read it back.

    This truncates the lineage in a way that survives executor loss. It also gives Spark accurate
    size statistics, so a later join broadcasts the result only if it is small.
    """
    spark = df.sparkSession
    path = make_temp_path(spark, "rows")
    df.write.parquet(path, partitionBy=split_by)
    return spark.read.schema(df.schema).parquet(path)


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, based on file sizes, without running a job."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def estimate_shuffle_tasks(df: DataFrame) -> int:
    """Estimate the number of tasks that read a shuffle of ``df``, without running a job.

    AQE coalesces small partitions, targeting the advisory partition size and one task per core.
    Coalescing never exceeds that size, so up to twice the target number of tasks may remain.
    """
    spark = df.sparkSession
    advisory_size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    task_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
        advisory_size
    )
    target_tasks = max(
        estimate_size_bytes(df) // task_bytes, spark.sparkContext.defaultParallelism
    )
    return min(2 * target_tasks, int(spark.conf.get("spark.sql.shuffle.partitions")))


def prepare_hash_join_keys(keys_df: DataFrame) -> DataFrame:
    """Prepare already distinct keys for a hash join, which avoids sorting the other side.

    Keys known to be small are left for Spark to broadcast; otherwise a shuffle hash hint is added.
    """
    broadcast_threshold = keys_df.sparkSession._jconf.autoBroadcastJoinThreshold()
    return (
        keys_df
        if estimate_size_bytes(keys_df) <= broadcast_threshold
        else keys_df.hint("shuffle_hash")
    )


def spread(df: DataFrame, source_df: DataFrame | None = None) -> DataFrame:
    """Repartition a small scan across cores before parsing. Large scans are not shuffled.

    A stream has no size estimate, so pass its source table as ``source_df``.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimate_size_bytes(df if source_df is None else source_df)
    num_tasks = min(size_bytes // _PARSE_TASK_BYTES, num_cores)
    return (
        df.repartition(num_tasks)
        if num_tasks > max(size_bytes // _SCAN_TASK_BYTES, 1)
        else df
    )
