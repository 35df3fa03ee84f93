"""Where jobs write their tables and how they cut lineage.

Output tables live under a root taken from the session: ``spark.quarry.output.dir`` when
set, else Spark's warehouse folder. Lineage is cut by storing intermediate tables in the
folder the cluster names in ``spark.checkpoint.dir``; jobs never pick a local folder.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_KEY = "spark.quarry.output.dir"


def output_root(spark: SparkSession) -> str:
    root = spark.conf.get(OUTPUT_DIR_KEY, None) or spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def output_path(spark: SparkSession, *parts: str) -> str:
    """Path of a job's table (or table family) under the output root."""
    return "/".join([output_root(spark), *parts])


def source_key(root: str) -> str:
    """Short stable name of an input folder: state kept for one source never mixes with another's."""
    return "src-" + hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:12]


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session; fails when the cluster names none."""
    folder = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder shared by all executors")
    return folder.rstrip("/")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Store ``df`` as a Parquet table in the shared checkpoint folder and read it back.

    A lost executor then re-reads the stored table instead of replaying the plan. Unlike
    an RDD checkpoint, this computes ``df`` once (a reliable checkpoint of an unpersisted
    plan runs it twice) and the re-read scan carries file-size statistics, so the
    optimizer can still pick broadcast joins against it.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/quarry-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialise(df: DataFrame) -> DataFrame:
    """Cache a small derived table (totals, one itemset level) and compute it now.

    Small results are recomputed from lineage if an executor is lost; large or
    iterative intermediates use :func:`cut_lineage` instead.
    """
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    df.count()
    return df


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Replace the Parquet table at ``path`` with ``df`` and return the stored table."""
    if partition_by:
        # Rebalance on the partition columns: each value lands in few files, and adaptive
        # execution splits a value that is too large for one task.
        writer = df.hint("rebalance", *partition_by).write.mode("overwrite").partitionBy(*partition_by)
    else:
        writer = df.write.mode("overwrite")
    writer.parquet(path)
    stored = df.sparkSession.read.schema(df.schema).parquet(path)
    return stored.select(*df.columns)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def scheme(spark: SparkSession, path: str) -> str:
    """Kind of file system that holds ``path``: ``file`` for a mounted disk, ``hdfs``, ``s3a`` and so on."""
    return str(_fs(spark, path)[0].getUri().getScheme())


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries in ``folder`` (empty when it does not exist)."""
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def file_stamps(spark: SparkSession, files: list[str]) -> dict[str, str]:
    """Size and modification time of each file, as a short text; every folder is listed once.

    Files are given as ``DataFrame.inputFiles`` names them, and returned under the name that
    ``_metadata.file_path`` has for them.
    """
    wanted, stamps = set(files), {}
    for folder in {name.rpartition("/")[0] for name in files}:
        decoded = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(spark.sparkContext._jvm.java.net.URI(folder)).toString()
        fs, p = _fs(spark, decoded)
        for status in fs.listStatus(p):
            name = status.getPath().toUri().toString()
            if f"{folder}/{name.rpartition('/')[2]}" in wanted:
                # A scan writes one slash where a URI names no host, a listing may write three.
                stamps[name.replace(":///", ":/", 1)] = f"{status.getLen()}-{status.getModificationTime()}"
    return stamps


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file (used as a commit record)."""
    fs, p = _fs(spark, path)
    fs.create(p, True).close()
