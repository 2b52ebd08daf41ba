"""Timetable readers: headed GTFS CSV files and the yearly timetable zip archive.

Ids, names and clock times stay text (``01`` keeps its zero, ``25:10:00`` is
not a time of day). ``stop_times`` binds its ten columns by position with
fixed types and rejects a header that names them differently. Other tables
are read by header name as text, then known numeric columns are cast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from puntuale.plans.storage import path_exists
from puntuale.schemas import ROUTE_ALIASES, STOP_TIMES
from puntuale.session import checkpoint_root

# Numeric columns of the GTFS tables; every other column is text.
NUMERIC_COLUMNS: dict[str, dict[str, str]] = {
    "routes": {"route_type": "bigint", "route_sort_order": "bigint"},
    "trips": {"direction_id": "bigint", "wheelchair_accessible": "bigint", "bikes_allowed": "bigint"},
    "stops": {"stop_lat": "double", "stop_lon": "double", "location_type": "bigint",
              "wheelchair_boarding": "bigint"},
    "calendar": {d: "bigint" for d in ("monday", "tuesday", "wednesday", "thursday", "friday", "saturday",
                                       "sunday")},
    "calendar_dates": {"exception_type": "bigint"},
    "shapes": {"shape_pt_lat": "double", "shape_pt_lon": "double", "shape_pt_sequence": "bigint",
               "shape_dist_traveled": "double"},
    "stop_times": {"stop_sequence": "bigint", "pickup_type": "bigint", "drop_off_type": "bigint",
                   "shape_dist_traveled": "double"},
}

# The tables of a yearly timetable archive, each stored as '{table}.txt'.
SCHEDULE_TABLES = ("routes", "trips", "stops", "stop_times", "calendar", "calendar_dates", "shapes", "feed_info")


def _csv_reader(spark: SparkSession):
    return (spark.read.option("header", True).option("escape", '"').option("quote", '"')
            .option("mode", "FAILFAST"))


def _empty_as_null(df: DataFrame) -> DataFrame:
    return df.select(*[F.when(F.col(f.name) == "", None).otherwise(F.col(f.name)).alias(f.name)
                       if isinstance(f.dataType, T.StringType) else F.col(f.name) for f in df.schema.fields])


def read_stop_times(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """``stop_times`` CSV with the fixed positional schema; a renamed or reordered header is an error.

    ``multi_line`` allows quoted line breaks at the cost of one task per file.
    """
    df = (_csv_reader(spark).schema(STOP_TIMES).option("enforceSchema", False)
          .option("multiLine", multi_line).csv(path))
    return _empty_as_null(df)


def read_schedule_table(spark: SparkSession, path: str, name: str, multi_line: bool = False) -> DataFrame | None:
    """A headed timetable CSV read by header name as text, known numeric columns cast.

    Returns None when the file does not exist.
    """
    if not path_exists(spark, path):
        return None
    if name == "stop_times":
        return read_stop_times(spark, path, multi_line)
    df = _empty_as_null(_csv_reader(spark).option("inferSchema", False).option("multiLine", multi_line).csv(path))
    casts = NUMERIC_COLUMNS.get(name, {})
    return df.select(*[F.col(c).cast(casts[c]).alias(c) if c in casts else F.col(c) for c in df.columns])


def read_route_aliases(spark: SparkSession, path: str) -> DataFrame:
    """The alias seed as two text columns; repeated lines and inner spaces are kept."""
    return (_csv_reader(spark).schema(ROUTE_ALIASES).option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False).csv(path))


_RECORDS = T.StructType([
    T.StructField("table_name", T.StringType()), T.StructField("line", T.LongType()),
    T.StructField("fields", T.ArrayType(T.StringType())),
])


def _record_expander(tables: tuple[str, ...], chunk: int = 50_000):
    """A function expanding zip archives into one record per CSV line (line 0 is the header).

    It is built as a closure that imports what it needs, so it is shipped to
    the executors by value and needs no installed copy of this package there.
    """
    wanted = {f"{t}.txt": t for t in tables}

    def expand(batches):
        import csv as _csv
        import io as _io
        import zipfile as _zipfile

        import pandas as _pd

        for batch in batches:
            for content in batch["content"]:
                with _zipfile.ZipFile(_io.BytesIO(content)) as archive:
                    for info in archive.infolist():
                        table = wanted.get(info.filename.rsplit("/", 1)[-1])
                        if table is None:
                            continue
                        with archive.open(info) as raw:
                            text = _io.TextIOWrapper(raw, encoding="utf-8-sig", newline="")
                            rows = []
                            # A blank line is an empty record, not a row.
                            for i, record in enumerate(filter(None, _csv.reader(text))):
                                rows.append((table, i, record))
                                if len(rows) >= chunk:
                                    yield _pd.DataFrame(rows, columns=["table_name", "line", "fields"])
                                    rows = []
                            if rows:
                                yield _pd.DataFrame(rows, columns=["table_name", "line", "fields"])

    return expand


def read_schedule_archive(spark: SparkSession, path: str, tables: tuple[str, ...] = SCHEDULE_TABLES
                          ) -> dict[str, DataFrame]:
    """Tables of a timetable zip archive, each as a DataFrame; members not in the archive are absent.

    A missing archive is an error. The archive is one binary file, expanded
    in a task with the standard ``zipfile`` and ``csv`` modules, streamed in
    batches; the records are then repartitioned so the typing and writing of
    each table runs in parallel.
    """
    if not path_exists(spark, path):
        raise FileNotFoundError(path)
    checkpoint_root(spark)
    records = (spark.read.format("binaryFile").load(path).select("content")
               .mapInPandas(_record_expander(tables), _RECORDS)).repartition("table_name", "line").checkpoint(eager=True)
    headers = {r.table_name: r.fields for r in records.where(F.col("line") == 0).select("table_name", "fields")
               .collect()}
    result: dict[str, DataFrame] = {}
    for table, header in headers.items():
        rows = records.where((F.col("table_name") == table) & (F.col("line") > 0))
        if table == "stop_times":
            if [h.strip() for h in header] != STOP_TIMES.fieldNames():
                raise ValueError(f"stop_times header does not match its fixed columns: {header}")
            names, types = STOP_TIMES.fieldNames(), {f.name: f.dataType.simpleString() for f in STOP_TIMES.fields}
        else:
            names, types = [h.strip() for h in header], NUMERIC_COLUMNS.get(table, {})
        cols = []
        for i, name in enumerate(names):
            field = F.get("fields", F.lit(i))
            value = F.when(field != "", field)
            cols.append((value.cast(types[name]) if types.get(name, "string") != "string" else value).alias(name))
        result[table] = rows.select(*cols)
    return result
