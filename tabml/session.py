"""Session defaults and shared-storage helpers."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, **extra: str) -> SparkSession:
    """A session with the settings the jobs assume: UTC time, adaptive execution, no UI."""
    builder = (
        SparkSession.builder.master(master)
        .appName("tabml")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    for key, value in extra.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by spark.checkpoint.dir.

    On a cluster this must be shared storage; it is read from the session. Only when
    nothing is configured (a local run) is a folder under the working directory chosen.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        # a local session has one machine, so its own temporary folder is shared storage
        configured = tempfile.mkdtemp(prefix="tabml-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame in the checkpoint folder so iterations do not grow the plan.

    Reliable checkpoints survive the loss of executors, unlike cached or local copies.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh sub-folder of the checkpoint folder for a job's intermediate tables."""
    root = checkpoint_root(spark)
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def output_path(spark: SparkSession, name: str) -> str:
    """Stable location of a job's written tables: under `spark.tabml.output.dir` when set,
    else beside the checkpoints in the shared folder."""
    root = spark.conf.get("spark.tabml.output.dir", None)
    if not root:
        root = f"{checkpoint_root(spark).rstrip('/')}/tabml-output"
    return f"{root.rstrip('/')}/{name}"


_SHIPPED: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers, for operators that run Python
    code on executors. A no-op when the session already ships it (for instance when it is
    installed on every node or passed with --py-files)."""
    sc = spark.sparkContext
    key = id(sc._jsc)
    if key in _SHIPPED:
        return
    if spark.conf.get("spark.tabml.shipPackage", "true") == "true":
        import os
        import zipfile

        here = os.path.dirname(os.path.abspath(__file__))
        parent = os.path.dirname(here)
        folder = tempfile.mkdtemp(prefix="tabml-package-")
        archive = os.path.join(folder, "tabml.zip")
        with zipfile.ZipFile(archive, "w") as zf:
            for root, _, files in os.walk(here):
                for name in files:
                    if name.endswith((".py", ".sql")):
                        full = os.path.join(root, name)
                        zf.write(full, os.path.relpath(full, parent))
        sc.addPyFile(archive)
    _SHIPPED.add(key)
