"""Spark session helpers shared by the command-line jobs and the tests."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

#: Settings every photospark job relies on: ANSI arithmetic, adaptive
#: execution (runtime broadcast choice, partition coalescing, skew-join
#: splitting) and a UTC session clock so that naive timestamps never shift.
DEFAULT_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Generated methods above 8000 bytes are never JIT-compiled by the JVM;
    # falling back to per-operator code for them is faster than running them
    # interpreted (the cleaning filter over twelve magnitudes is one such).
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


def build_session(master: str | None = None, app_name: str = "photospark",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's default settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """Shared folder for checkpoints and intermediate tables.

    On a cluster the folder named by ``spark.checkpoint.dir`` must be set to
    shared storage. Only when it is unset (a local session, a test) does this
    pick a fresh private folder and record it in the session.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    if not spark.sparkContext.master.startswith("local") or spark.sparkContext.master.startswith("local-cluster"):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    folder = tempfile.mkdtemp(prefix="photospark-ckpt-")
    spark.conf.set("spark.checkpoint.dir", folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def scratch_path(spark: SparkSession, name: str) -> str:
    """A path for an intermediate table under the shared checkpoint folder."""
    return os.path.join(checkpoint_dir(spark), name)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``photospark`` importable in Python workers (once per application).

    Jobs that run Python inside tasks (Arrow batch kernels) call this; it
    zips the installed package and adds it with ``addPyFile``, which Spark
    distributes to every executor.
    """
    import shutil

    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    shipped = spark.conf.get("spark.submit.pyFiles", "") or ""
    if "photospark" in shipped:
        # Already given to spark-submit with --py-files.
        _SHIPPED.add(key)
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    staging = tempfile.mkdtemp(prefix="photospark-pkg-")
    archive = shutil.make_archive(os.path.join(staging, "photospark"), "zip",
                                  root_dir=os.path.dirname(pkg_dir), base_dir="photospark")
    sc.addPyFile(archive)
    _SHIPPED.add(key)


def materialize(df, name: str):
    """Write ``df`` as a table under the shared checkpoint folder and read it back.

    Cuts the lineage like a reliable checkpoint, but computes ``df`` once
    (``Dataset.checkpoint`` runs its input a second time to write it). The
    folder is new for every call.
    """
    import uuid

    spark = df.sparkSession
    path = os.path.join(checkpoint_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")
    df.write.parquet(path)
    return spark.read.parquet(path)
