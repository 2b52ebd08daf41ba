"""Session helpers: building a session and finding shared storage for job output."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "puntuale", **conf: str) -> SparkSession:
    """Create or reuse a session with the settings these jobs are written for.

    AQE stays on so that join strategies and shuffle partition counts are chosen
    from runtime sizes, and skewed sort-merge joins are split; the UI is off
    because jobs run unattended. On a large cluster also set, through ``conf``:
    ``spark.sql.shuffle.partitions`` to about the shuffled bytes of the dedup
    step divided by 128 MB (AQE coalesces from there),
    ``spark.sql.files.maxPartitionBytes`` so scan tasks stay near 128 to 256 MB,
    and ``spark.checkpoint.dir`` to shared storage for job output.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.sql.sources.partitionOverwriteMode": "static",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's shared checkpoint folder, setting one only when none is configured.

    On a cluster ``spark.checkpoint.dir`` must name shared storage; a missing
    setting there is an error. In local mode (tests, single-machine runs) a
    fresh local folder is used instead.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="puntuale-"))
        return sc.getCheckpointDir()
    raise RuntimeError("spark.checkpoint.dir must name a shared folder for job output")


def run_folder(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark).rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"
