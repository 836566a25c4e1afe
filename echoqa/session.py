"""Session settings and shared storage locations.

Jobs that persist state (indexes, answer history, stream checkpoints, lineage
cuts) need a folder that every executor can reach. The library reads it from
the session's ``spark.checkpoint.dir``; it never invents a machine-local one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Streams remember every id they have seen; on disk that outgrows no executor's memory.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the runtime options the jobs are tuned for (AQE, UTC, Arrow, stream state on disk)."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when the session names none: state written to a folder that only
    one machine sees would be lost with that machine.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
        )
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique location under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/echoqa-{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame, name: str = "cut") -> DataFrame:
    """Materialise ``df`` reliably in the shared checkpoint folder and cut its lineage.

    Used between the steps and rounds of iterative jobs so that a lost
    executor recomputes one step, not the whole history of rounds. The input
    is cached while the checkpoint is written, so it is computed once (a
    bare ``checkpoint`` computes it once to count and again to write).
    """
    from pyspark import StorageLevel

    checkpoint_root(df.sparkSession)
    df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist(blocking=True)


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop-compatible file system."""
    fs, jpath = _fs_path(spark, path)
    return bool(fs.exists(jpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether the path is a folder, on any Hadoop-compatible file system."""
    fs, jpath = _fs_path(spark, path)
    return bool(fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory())


def stored_bytes(spark: SparkSession, path: str) -> int:
    """The size of a file or of all files in a folder; 0 if there is none."""
    fs, jpath = _fs_path(spark, path)
    return fs.getContentSummary(jpath).getLength() if fs.exists(jpath) else 0


def modified_at(spark: SparkSession, path: str) -> int:
    """When a file or folder was last changed, in milliseconds since 1970."""
    fs, jpath = _fs_path(spark, path)
    return fs.getFileStatus(jpath).getModificationTime()


def completed_folders(spark: SparkSession, path: str) -> list[str]:
    """The folders directly below ``path`` that Spark has written completely, by name."""
    if not path_exists(spark, path):
        return []
    fs, jpath = _fs_path(spark, path)
    folders = sorted(st.getPath().toString() for st in fs.listStatus(jpath) if st.isDirectory())
    return [folder for folder in folders if path_exists(spark, f"{folder}/_SUCCESS")]


def write_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, replacing an earlier one."""
    fs, jpath = _fs_path(spark, path)
    out = fs.create(jpath, True)
    out.close()
