"""Ingestion of snapshots into flat monthly Parquet folders, and their registration as tables.

Output layout under ``out_root``:

- ``{entity}/month=YYYY-MM/``: flat rows of one entity and archive month.
- ``quarantine/{entity}/month=YYYY-MM/``: members that cannot serve as snapshots, with the reason.

Every write replaces only the months it converts (dynamic partition
overwrite), so a rerun is idempotent and other months are untouched. A month
that no longer gives any rows is emptied last. Snapshots are parsed once, before
anything is replaced: a run that fails on its input leaves the stored months as they were.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from puntuale.operators import flatten as FL
from puntuale.plans.storage import empty_partitions, list_children, remove_own_folder
from puntuale.schemas import TRIP_UPDATES, VEHICLE_POSITIONS
from puntuale.session import run_folder
from puntuale.sources import feed as FD
from puntuale.sources.snapshots import read_snapshots

ENTITIES = (FD.TRIP_UPDATE_ENTITY, FD.VEHICLE_POSITION_ENTITY)
QUARANTINE = T.StructType([T.StructField(n, T.StringType(), True)
                           for n in ("archive", "member_path", "reason", "body", "month")])
AUDIT = "entity string, month string, members bigint, bad_members bigint, quarantined bigint, rows bigint"
_FLATTEN = {FD.TRIP_UPDATE_ENTITY: FL.flatten_trip_updates, FD.VEHICLE_POSITION_ENTITY: FL.flatten_vehicle_positions}
_SCHEMA = {FD.TRIP_UPDATE_ENTITY: TRIP_UPDATES, FD.VEHICLE_POSITION_ENTITY: VEHICLE_POSITIONS}


def with_month(schema: T.StructType) -> T.StructType:
    """A copy of ``schema`` with a trailing ``month`` text column."""
    return T.StructType([*schema.fields, T.StructField("month", T.StringType(), True)])


def month_range(first: str, last: str) -> list[str]:
    """``YYYY-MM`` keys from ``first`` to ``last`` inclusive."""
    y, m = map(int, first.split("-"))
    end = tuple(map(int, last.split("-")))
    months = []
    while (y, m) <= end:
        months.append(f"{y:04d}-{m:02d}")
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return months


def _dynamic_write(df: DataFrame, path: str, partition: str = "month") -> None:
    (df.sortWithinPartitions(partition).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition).parquet(path))


def write_month(df: DataFrame, out_root: str, entity: str, month: str) -> None:
    """Write one entity-month of flat rows as ``{out_root}/{entity}/month={month}``, replacing only it."""
    df.drop("month").write.mode("overwrite").parquet(f"{out_root}/{entity}/month={month}")


def read_flat(spark: SparkSession, out_root: str, entity: str) -> DataFrame:
    """All written months of one entity, with the flat columns plus ``month``."""
    return spark.read.schema(with_month(_SCHEMA[entity])).parquet(f"{out_root}/{entity}")


def convert_members(spark: SparkSession, members: DataFrame, entity: str, out_root: str,
                    months: Sequence[str] = ()) -> DataFrame:
    """Write the flat rows and the quarantine of ``members`` by month, and return the audit per month.

    ``months`` names further months to replace although they may have no members.
    Audit columns: entity, month, members, bad_members (bodies that are not one
    JSON object), quarantined (members set aside for any reason) and rows (flat rows).
    """
    stored = f"{run_folder(spark, 'parsed-snapshots')}/{entity}"
    parsed = FD.parse_members(members.withColumn("month", FD.archive_month()))
    parsed = parsed.withColumn("reason", FD.quarantine_reason(parsed))
    parsed.withColumn("body", F.when(F.col("reason").isNotNull(), F.col("body"))).write.parquet(stored)
    parsed = spark.read.parquet(stored)

    _dynamic_write(_FLATTEN[entity](parsed, "month"), f"{out_root}/{entity}")
    _dynamic_write(parsed.where(F.col("reason").isNotNull()).select(QUARANTINE.fieldNames()),
                   f"{out_root}/quarantine/{entity}")
    bad = F.col("reason").isNotNull()
    audit = FL.member_yield(parsed, "month", "reason").groupBy("month").agg(
        F.count(F.lit(1)).alias("members"), F.count_if(~F.col("parsed")).alias("bad_members"),
        F.count_if(bad).alias("quarantined"), F.sum("rows").alias("rows")).select(F.lit(entity).alias("entity"), "*").collect()
    converted = {*months, *(r.month for r in audit)}
    empty_partitions(spark, f"{out_root}/{entity}", "month", converted - {r.month for r in audit if r.rows},
                     with_month(_SCHEMA[entity]))
    empty_partitions(spark, f"{out_root}/quarantine/{entity}", "month",
                     converted - {r.month for r in audit if r.quarantined}, QUARANTINE)
    remove_own_folder(spark, stored)
    return spark.createDataFrame(audit, AUDIT)


def ingest_entity(spark: SparkSession, feed_files: DataFrame, entity: str, out_root: str,
                  months: Sequence[str] | None = None) -> DataFrame:
    """Convert one entity's archives (optionally only ``months``) and return the audit of :func:`convert_members`."""
    files = feed_files.where(F.col("archive").startswith(f"{entity}_"))
    if months is not None:
        files = files.where(F.col("archive").isin([FD.archive_name(entity, m) for m in months]))
    return convert_members(spark, FD.distinct_members(files), entity, out_root)


def ingest_snapshot_folder(spark: SparkSession, root: str, out_root: str,
                           entities: Sequence[str] = ENTITIES) -> DataFrame:
    """Convert the extracted snapshots below ``{root}/{entity}_{YYYY-MM}/`` and return the audit per entity and month.

    Every month with a folder is replaced, also when its folder holds no
    snapshots any more. Files that are not one JSON object, empty ones included,
    go to the quarantine.
    """
    audits = []
    for entity in entities:
        folders = [name for name in list_children(spark, root) if re.fullmatch(rf"{entity}_\d{{4}}-\d{{2}}", name)]
        if folders:
            members = read_snapshots(spark, [f"{root}/{name}" for name in folders])
            audits.append(convert_members(spark, members, entity, out_root, [name[-7:] for name in folders]))
    return reduce(DataFrame.unionByName, audits, spark.createDataFrame([], AUDIT))


def backfill(spark: SparkSession, feed_files: DataFrame, out_root: str, first_month: str, last_month: str,
             entities: Sequence[str] = ENTITIES) -> DataFrame:
    """Convert every entity-month in range whose archive exists; a missing archive is skipped.

    The list of archive names is one small distinct over the ``archive``
    column; read errors of present archives propagate.
    """
    wanted = {FD.archive_name(e, m): (e, m) for e in entities for m in month_range(first_month, last_month)}
    present = {r[0] for r in feed_files.where(F.col("archive").isin(list(wanted))).select("archive").distinct()
               .collect()}
    audits = []
    for entity in entities:
        months = [m for (e, m) in (wanted[a] for a in sorted(present)) if e == entity]
        if months:
            audits.append(ingest_entity(spark, feed_files, entity, out_root, months)
                          .where(F.col("month").isin(months)))
    if not audits:
        return spark.createDataFrame([], "entity string, month string, members bigint, bad_members bigint, rows bigint")
    result = audits[0]
    for audit in audits[1:]:
        result = result.unionByName(audit)
    return result.select("entity", "month", "members", "bad_members", "rows")


def register_tables(spark: SparkSession, out_root: str, names: Mapping[str, str]) -> DataFrame:
    """Register one catalog table per entity over all its month folders, replacing earlier definitions.

    The table points at the files (no copy); partitions are recovered so that
    every month folder, including ones written later and registered again,
    is readable. Returns table name, distinct months and rows read through it.
    """
    counts = []
    for entity, name in names.items():
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in with_month(_SCHEMA[entity]).fields)
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet PARTITIONED BY (month) "
                  f"LOCATION '{out_root}/{entity}'")
        spark.catalog.recoverPartitions(name)
        counts.append(spark.table(name).agg(F.lit(name).alias("table_name"),
                                            F.count_distinct("month").alias("months"),
                                            F.count(F.lit(1)).alias("rows")))
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result
