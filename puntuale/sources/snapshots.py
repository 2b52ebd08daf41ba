"""Snapshot files as member rows (``archive``, ``member_path``, ``body``), the input of feed parsing.

Two layouts are read:

- monthly ``{entity}_{YYYY-MM}.tar.gz`` archives whose members sit under
  ``dt=YYYY-MM-DD/hour=HH/``: each archive is expanded in one task (gzip
  streams cannot be split) with the standard ``tarfile`` module;
- a folder tree ``dt=*/hour=*/*.json``: each file is one document, read
  whole, so compact and indented JSON are handled alike.

Parsing then goes through :func:`puntuale.sources.feed.parse_members`, which
resolves key case and reads the explicit schema.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MEMBERS = T.StructType([
    T.StructField("archive", T.StringType()), T.StructField("member_path", T.StringType()),
    T.StructField("body", T.StringType()),
])


def _tar_expander():
    """A self-contained function expanding tar.gz contents into member rows (shipped by value)."""

    def expand(batches):
        import io as _io
        import re as _re
        import tarfile as _tarfile

        import pandas as _pd

        folder = _re.compile(r"(dt=\d{4}-\d{2}-\d{2}/hour=\d{1,2}/[^/]+)$")
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                archive = path.rsplit("/", 1)[-1]
                rows = []
                with _tarfile.open(fileobj=_io.BytesIO(content), mode="r:*") as tar:
                    for info in tar:
                        if not info.isfile():
                            continue
                        match = folder.search(info.name)
                        if match is None:
                            continue
                        data = tar.extractfile(info).read()
                        rows.append((archive, match.group(1), data.decode("utf-8", errors="replace")))
                        if len(rows) >= 2_000:
                            yield _pd.DataFrame(rows, columns=["archive", "member_path", "body"])
                            rows = []
                if rows:
                    yield _pd.DataFrame(rows, columns=["archive", "member_path", "body"])

    return expand


def read_snapshot_archives(spark: SparkSession, paths: list[str], partitions: int | None = None) -> DataFrame:
    """Members of the given tar.gz archives, one row per JSON member, keeping its dt/hour path.

    The expanded members are repartitioned (``partitions``, default the
    session's shuffle partitions) so that parsing runs in parallel even when
    there are few archives.
    """
    raw = spark.read.format("binaryFile").load(paths).select("path", "content")
    members = raw.mapInPandas(_tar_expander(), MEMBERS)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    return members.repartition(n)


def _as_rows(spark: SparkSession, texts) -> DataFrame:
    """The strings of a JVM array as column ``value``, without a trip through Python for each."""
    gateway, jvm = spark.sparkContext._gateway, spark.sparkContext._jvm
    objects = gateway.new_array(jvm.java.lang.Object, len(texts))
    jvm.java.lang.System.arraycopy(texts, 0, objects, 0, len(texts))
    rows = spark._jsparkSession.createDataset(jvm.java.util.Arrays.asList(objects), jvm.org.apache.spark.sql.Encoders.STRING())
    return DataFrame(rows.toDF(), spark)


def _member_columns(path: str, archive: str | None) -> list[Column]:
    """``archive`` and ``member_path`` of a file; the archive is named like the folder above ``dt=`` unless given."""
    parts = r"([^/]+)/(dt=[^/]+/hour=[^/]+/[^/]+\.json)$"
    return [(F.regexp_extract(path, parts, 1) if archive is None else F.lit(archive)).alias("archive"),
            F.regexp_extract(path, parts, 2).alias("member_path")]


def read_snapshots(spark: SparkSession, roots: str | list[str], archive: str | None = None) -> DataFrame:
    """Members of ``dt=*/hour=*/*.json`` folder trees, each file read whole as one document; other files are ignored.

    ``archive`` names the source in the output (defaults to the name of each file's
    root folder). Spark's readers pass over files without content, so these are
    taken from the file listing and get an empty body.
    """
    roots = [root.rstrip("/") for root in ([roots] if isinstance(roots, str) else roots)]
    below_root = F.col("path").rlike("(" + "|".join(re.escape(root.rsplit("/", 1)[-1]) for root in roots)
                                     + r")/dt=[^/]+/hour=[^/]+/[^/]+\.json$")

    def reader(source: str):
        return spark.read.format(source).option("recursiveFileLookup", True).option("pathGlobFilter", "*.json")

    texts = reader("text").option("wholetext", True).load(roots).select(
        F.col("_metadata.file_path").alias("path"), F.col("value").alias("body"))
    files = reader("binaryFile").load(roots)
    listed = _as_rows(spark, files._jdf.inputFiles())
    # Listed paths are percent-encoded, where a plus sign stands for itself.
    listed = listed.select(F.url_decode(F.replace("value", F.lit("+"), F.lit("%2B"))).alias("path"))
    named = _member_columns("path", archive)
    empty = listed.where(below_root).select(*named).join(
        files.where(below_root).select(*named), ["archive", "member_path"], "left_anti")
    return texts.where(below_root).select(*named, "body").unionByName(empty.withColumn("body", F.lit("")))
