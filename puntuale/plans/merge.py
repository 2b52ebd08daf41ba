"""Upserting new reports into a stored table of newest reports per stop visit and day.

The stored table is Parquet partitioned by ``dt``. A batch can only change the
days it carries. Its newest reports are written once, by day, to a fresh
folder. Days the table does not hold yet are moved into it as they are. For the
others a merge reads just those day partitions, picks the winner per key
among stored and new rows with the same ordering as the full dedup, stages
the result, and then replaces those day partitions from the staged copy. No
step reads and overwrites the same files, untouched days are never rewritten,
and merging a batch twice changes nothing.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from puntuale.operators import punctuality as P
from puntuale.plans.storage import NULL_PARTITION, list_children, move_folders
from puntuale.schemas import L, S, struct_of

LATEST_REPORTS = struct_of(
    ("entity_id", S), ("trip_id", S), ("route_id", S), ("stop_sequence", L), ("stop_id", S),
    ("arrival_delay", L), ("arrived_at", T.TimestampType()), ("departure_delay", L),
    ("departed_at", T.TimestampType()), ("trip_delay", L), ("feed_at", T.TimestampType()), ("dt", T.DateType()),
)


def read_latest(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(LATEST_REPORTS).parquet(path).select(*LATEST_REPORTS.fieldNames())


def write_latest(df: DataFrame, path: str, replace_all: bool, files_per_day: int = 8) -> None:
    """Write the reports by day; rows are dealt by day and trip first, so a day has few files."""
    share = F.pmod(F.xxhash64("trip_id"), F.lit(files_per_day))
    (df.select(*LATEST_REPORTS.fieldNames()).repartition("dt", share).write.mode("overwrite")
     .option("partitionOverwriteMode", "static" if replace_all else "dynamic").partitionBy("dt").parquet(path))


def write_newest(reports: DataFrame, path: str, files_per_day: int = 8) -> None:
    """Write the newest of ``reports`` per stop visit and day to the fresh folder ``path``, by day.

    Rows are dealt by day and visit before the newest is chosen, so one shuffle
    and one sort serve both the choice and the files.
    """
    visit = [c for c in P.STOP_VISIT_KEY if c != "dt"]
    dealt = (reports.select(*LATEST_REPORTS.fieldNames())
             .withColumn("_share", F.pmod(F.xxhash64(*visit), F.lit(files_per_day))).repartition("dt", "_share"))
    (P.latest_per_key(dealt, ("dt", "_share", *visit), P.REPORT_ORDER).drop("_share")
     .write.mode("overwrite").partitionBy("dt").parquet(path))


def day_filter(days: list) -> Column:
    """Rows whose ``dt`` is one of ``days``, where None stands for the NULL day."""
    known = F.col("dt").isin([d for d in days if d is not None])
    return known | F.col("dt").isNull() if None in days else known


def _day_folders(spark: SparkSession, path: str) -> set[str]:
    return {name for name in list_children(spark, path) if name.startswith("dt=")}


def _days(folders: set[str]) -> list[_dt.date | None]:
    values = [name.removeprefix("dt=") for name in sorted(folders)]
    return [None if v == NULL_PARTITION else _dt.date.fromisoformat(v) for v in values]


def merge_days(spark: SparkSession, path: str, staged_batch: DataFrame, staging_path: str) -> list[_dt.date | None]:
    """Merge staged trip updates into the stored newest-report table at ``path`` and return the days they touched.

    ``staging_path`` is a fresh folder for the batch's newest reports and the
    merged copy of the days that were stored before. Keys match with NULLs equal
    (the window groups NULLs together); for each key the row that wins the
    report order is kept, stored or new. The batch is read once.
    """
    new_path, merged_path = f"{staging_path}/new", f"{staging_path}/merged"
    write_newest(P.with_feed_day(staged_batch), new_path)
    folders = _day_folders(spark, new_path)
    stored = folders & _day_folders(spark, path)
    if stored:
        touched = day_filter(_days(stored))
        both = read_latest(spark, path).where(touched).unionByName(read_latest(spark, new_path).where(touched))
        write_newest(both, merged_path)
        write_latest(read_latest(spark, merged_path), path, replace_all=False)
    move_folders(spark, new_path, path, folders - stored)
    return _days(folders)


def merge_latest_reports(spark: SparkSession, path: str, staged_batch: DataFrame, staging_path: str) -> DataFrame:
    """Merge staged trip updates as :func:`merge_days` does and return the whole stored table."""
    merge_days(spark, path, staged_batch, staging_path)
    return read_latest(spark, path)
