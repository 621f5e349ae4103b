"""File operations via the Hadoop FileSystem API, for any path Spark can read: local, HDFS or object storage."""

import re
from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

_SMALL_INPUT_BYTES = 256 * 1024
_SPLIT_BYTES = 128 * 1024 * 1024


def exists(spark: SparkSession, path: str) -> bool:
    """Return True if a file or folder exists at ``path``."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def find(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths under ``folder`` that match the glob ``pattern``."""
    return sorted(
        status.getPath().toString()
        for status in _glob(spark, f"{literal(folder)}/{pattern}")
    )


def literal(path: str) -> str:
    """Escape glob metacharacters in ``path`` so that Spark's readers treat it literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def require_input(spark: SparkSession, path: str) -> None:
    """Raise ``FileNotFoundError`` if ``path``, which may be a glob, matches nothing."""
    if not _glob(spark, path):
        raise FileNotFoundError(f"the input {path} does not exist")


def require_new_output(spark: SparkSession, path: str) -> None:
    """Raise ``FileExistsError`` if ``path`` already exists."""
    if exists(spark, path):
        raise FileExistsError(f"the output {path} already exists")


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents."""
    fs, hadoop_path = _resolve(spark, path)
    fs.mkdirs(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file."""
    fs, hadoop_path = _resolve(spark, path)
    fs.create(hadoop_path, False).close()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder within the same file system."""
    fs, source_path = _resolve(spark, source)
    if not fs.rename(source_path, _resolve(spark, target)[1]):
        raise OSError(f"could not move {source} to {target}")


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition a file scan across all cores if it has too few input splits, as a single gzip file does."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    files = df.inputFiles()
    if not 0 < len(files) < n_cores:
        return df
    fs, first_file = _resolve(df.sparkSession, unquote(files[0]))
    estimated_bytes = fs.getFileStatus(first_file).getLen() * len(files)
    has_enough_splits = estimated_bytes >= n_cores * _SPLIT_BYTES and not files[
        0
    ].endswith(".gz")
    return (
        df
        if has_enough_splits or estimated_bytes < _SMALL_INPUT_BYTES
        else df.repartition(n_cores)
    )


def _glob(spark: SparkSession, pattern: str) -> list[JavaObject]:
    fs, hadoop_path = _resolve(spark, pattern)
    return list(fs.globStatus(hadoop_path) or [])


def _resolve(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
