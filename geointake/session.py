"""Spark session settings and the shared working folder.

Jobs that write tables, checkpoints or GeoJSON need a folder every executor
can reach.  That folder is the one the cluster names in ``spark.checkpoint.dir``
(or ``geointake.work.dir`` when a deployment wants a separate one).  Only a
local-mode session without either setting gets a fresh folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

WORK_DIR_CONF = "geointake.work.dir"
CHECKPOINT_CONF = "spark.checkpoint.dir"

# Settings every session of this library relies on: UTC wall clock for
# timestamp_ntz arithmetic, ANSI casts (overflow is an error) and AQE.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None,
    app_name: str = "geointake",
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with the library's defaults."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    if value:
        return value
    return spark.sparkContext.getConf().get(key, None) or None


def shared_root(spark: SparkSession) -> str:
    """The shared folder for this session's outputs.

    Uses ``geointake.work.dir``, else ``spark.checkpoint.dir``.  A local-mode
    session with neither gets a new temporary folder, which is also set as the
    checkpoint folder so that ``DataFrame.checkpoint`` works.
    """
    root = _conf(spark, WORK_DIR_CONF) or _conf(spark, CHECKPOINT_CONF)
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_CONF} (or {WORK_DIR_CONF}) to a folder shared by all executors"
        )
    root = tempfile.mkdtemp(prefix="geointake-")
    spark.conf.set(WORK_DIR_CONF, root)
    spark.sparkContext.setCheckpointDir(os.path.join(root, "checkpoints"))
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` usable, honouring the cluster's setting."""
    if spark.sparkContext.getCheckpointDir():
        return
    configured = _conf(spark, CHECKPOINT_CONF)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return
    spark.sparkContext.setCheckpointDir(os.path.join(shared_root(spark), "checkpoints"))


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh, uniquely named folder for one run of ``job``."""
    ensure_checkpoint_dir(spark)
    return f"{shared_root(spark)}/{job}/{uuid.uuid4().hex}"
