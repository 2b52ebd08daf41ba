"""Loading the yearly timetable archive, or single corrected tables, into stored tables, one folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from puntuale.plans.storage import path_exists
from puntuale.session import run_folder
from puntuale.sources.timetable import SCHEDULE_TABLES, read_schedule_archive, read_schedule_table


def load_timetable(spark: SparkSession, archive_path: str, target_root: str,
                   tables: tuple[str, ...] = SCHEDULE_TABLES) -> DataFrame:
    """Replace each table present in the archive at ``{target_root}/{table}``; absent members are skipped.

    Returns table name and rows loaded for every loaded table.
    """
    loaded = read_schedule_archive(spark, archive_path, tables)
    counts = []
    for table, df in loaded.items():
        df.write.mode("overwrite").parquet(f"{target_root}/{table}")
        counts.append(spark.read.parquet(f"{target_root}/{table}")
                      .agg(F.lit(table).alias("table_name"), F.count(F.lit(1)).alias("rows")))
    if not counts:
        return spark.createDataFrame([], "table_name string, rows bigint")
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result


def replace_tables(spark: SparkSession, csv_root: str, target_root: str,
                   tables: tuple[str, ...] = SCHEDULE_TABLES) -> DataFrame:
    """Replace each stored table that has a file ``{csv_root}/{table}.txt``; the others stay as they are.

    All files are read and typed before the first table is replaced, so a file
    that does not fit its table's columns changes nothing. Returns each table
    stored afterwards, whether a file replaced it, and its rows.
    """
    staged = run_folder(spark, "timetable-tables")
    replaced = []
    for table in tables:
        rows = read_schedule_table(spark, f"{csv_root}/{table}.txt", table)
        if rows is not None:
            rows.write.parquet(f"{staged}/{table}")
            replaced.append(table)
    for table in replaced:
        spark.read.parquet(f"{staged}/{table}").write.mode("overwrite").parquet(f"{target_root}/{table}")
    result = spark.createDataFrame([], "table_name string, replaced boolean, rows bigint")
    for table in tables:
        if path_exists(spark, f"{target_root}/{table}"):
            result = result.unionByName(spark.read.parquet(f"{target_root}/{table}").agg(
                F.lit(table).alias("table_name"), F.lit(table in replaced).alias("replaced"), F.count(F.lit(1)).alias("rows")))
    return result
