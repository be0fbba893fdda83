"""Session-level helpers: where jobs may write, and how views are named."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession

VIEW_PREFIX = "tidemark_"

#: Most bytes of a file that one task reads for a grouping of nearly unique rows.
SPLIT_BYTES = 16 * 2**20


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that write intermediate or output files put them below this folder,
    which on a cluster must be shared storage visible to every executor.  The
    setting is read from the session and never invented here: a session
    without it is a configuration error.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example an HDFS or object-store path) before running jobs "
            "that write files"
        )
    return base.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, not yet existing folder for one run of ``job``."""
    return f"{shared_dir(spark)}/tidemark/{job}/{uuid.uuid4().hex}"


def temporary_dir(spark: SparkSession, job: str) -> str:
    """A fresh, empty shared folder, which is removed when the Spark application ends."""
    folder = run_dir(spark, job)
    files, path = _file_system(spark, folder)
    files.mkdirs(path)
    files.deleteOnExit(path)
    return folder


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a fresh shared folder and return the table read back.

    Later steps then start from the files: nothing is computed twice, a lost
    executor costs only its own tasks, and each reader scans just the columns
    it needs.  The folder is removed when the Spark application ends.
    """
    spark = df.sparkSession
    folder = run_dir(spark, job)
    df.write.parquet(folder)
    files, path = _file_system(spark, folder)
    files.deleteOnExit(path)
    return spark.read.schema(df.schema).parquet(folder)


def in_small_splits(df: DataFrame) -> DataFrame:
    """``df`` itself, after limiting the session's file splits to ``SPLIT_BYTES``.

    A task that groups nearly unique rows holds all rows of its split, which take
    far more memory than the compressed file.  Spark reads the setting when a lazy
    result runs, so it stays.  A smaller limit set by the caller stays too.
    """
    _limit_size(df.sparkSession, "spark.sql.files.maxPartitionBytes")
    return df


def in_small_merges(df: DataFrame) -> DataFrame:
    """``df`` itself, after limiting what adaptive execution merges into one task to ``SPLIT_BYTES``.

    Narrow rows are small in a shuffle but not in the memory of a task that groups
    them, so a merged partition of Spark's usual size holds too many.
    """
    _limit_size(df.sparkSession, "spark.sql.adaptive.advisoryPartitionSizeInBytes")
    return df


def _limit_size(spark: SparkSession, setting: str) -> None:
    """Lower a size among the session's settings to ``SPLIT_BYTES``; a smaller one stays."""
    size, unit = re.fullmatch(r"(\d+)([a-z]?)[a-z]*", spark.conf.get(setting).strip().lower()).groups()
    if int(size) * 1024 ** "bkmgtp".index(unit or "b") > SPLIT_BYTES:
        spark.conf.set(setting, str(SPLIT_BYTES))


def in_small_tasks(table: DataFrame) -> DataFrame:
    """``table`` itself, after limiting the rows that a task holds before and after a shuffle.

    Files are read in small splits, and a shuffle starts with at least as many
    partitions as there are splits, so a larger table has more tasks, not larger
    ones.  Adaptive execution merges partitions that turn out small.  ``table`` is
    read from files, filtered at most: counting its splits then runs no job.
    """
    setting = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    conf = in_small_splits(table).sparkSession.conf
    splits = table.rdd.getNumPartitions()
    if splits > int(conf.get(setting, None) or conf.get("spark.sql.shuffle.partitions")):
        conf.set(setting, str(splits))
    return table


def shared_file(spark: SparkSession, data: bytes, job: str) -> str:
    """Put ``data`` into a file that every executor gets a copy of.

    Returns the name under which ``SparkFiles.get`` finds it in a task.  The
    original lies in the shared folder until the Spark application ends.
    """
    target = f"{run_dir(spark, job)}.bin"
    files, path = _file_system(spark, target)
    stream = files.create(path)
    stream.write(bytearray(data))
    stream.close()
    files.deleteOnExit(path)
    spark.sparkContext.addFile(target)
    return target.rpartition("/")[2]


def _file_system(spark: SparkSession, target: str):
    """The Hadoop file system that holds ``target``, and its path there."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(target)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def view_name(base: str) -> str:
    """Session view name for a job's intermediate relation."""
    return f"{VIEW_PREFIX}{base}"
