"""Small filesystem helpers over the Hadoop FileSystem API, so paths may be local or shared storage."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import SparkSession
from pyspark.sql import types as T

# Spark's folder name for rows whose partition column is NULL.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def has_data_files(spark: SparkSession, path: str) -> bool:
    """True when the folder exists and holds a data file or partition folder (not only markers).

    Only the top level is listed, so the check costs one listing whatever the
    table's size.
    """
    return any(not name.startswith(("_", ".")) for name in list_children(spark, path))


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside a folder (empty when it does not exist)."""
    if not path_exists(spark, path):
        return []
    fs, p = _fs_path(spark, path)
    return sorted(status.getPath().getName() for status in fs.listStatus(p))


def empty_partitions(spark: SparkSession, path: str, partition: str, values: Iterable, schema: T.StructType) -> None:
    """Overwrite the stored partitions of these values with no rows.

    A dynamic overwrite leaves a partition as it is when the new result has no
    rows for it, so partitions that a job converts anew and that may have become
    empty go through here. Values that are not stored are skipped; None stands for the partition of NULL.
    """
    stored = set(list_children(spark, path))
    columns = T.StructType([field for field in schema.fields if field.name != partition])
    for folder in sorted({f"{partition}={NULL_PARTITION if value is None else value}" for value in values} & stored):
        spark.createDataFrame([], columns).write.mode("overwrite").parquet(f"{path}/{folder}")


def move_folders(spark: SparkSession, source: str, target: str, names: Iterable[str]) -> None:
    """Move folders of these names from ``source`` into ``target``, which must not hold them yet and is made if missing."""
    fs, to = _fs_path(spark, target)
    fs.mkdirs(to)
    for name in sorted(names):
        if not fs.rename(_fs_path(spark, f"{source}/{name}")[1], _fs_path(spark, f"{target}/{name}")[1]):
            raise OSError(f"could not move {source}/{name} into {target}")


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job itself wrote in this run and no longer needs."""
    fs, p = _fs_path(spark, path)
    fs.delete(p, True)
