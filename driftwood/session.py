"""Session helpers: building a session for command-line runs and finding shared scratch space.

Jobs that stage intermediate files, keep streaming checkpoints or cut lineage write under the folder the
cluster names in ``spark.checkpoint.dir``. Only when that setting is absent (a laptop or a test run) do we
create a local folder and register it, so the same code works unchanged on a cluster.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def build_session(app_name: str = "driftwood", master: str | None = None, **conf: str) -> SparkSession:
    """A session with the settings the jobs assume: UTC clock, AQE on, no web UI."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def scratch_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and staged data, as the session names it.

    Reads ``spark.checkpoint.dir`` from the session (or the checkpoint directory already set on the
    context). If neither is set, a local folder is created and registered; that fallback is meant for
    single-machine runs only.
    """
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="driftwood-")
        spark.conf.set(CHECKPOINT_DIR_KEY, root)
    spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the scratch root for one run of one job."""
    path = f"{scratch_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path


def unique_name(prefix: str) -> str:
    """A catalog-safe unique identifier, for namespaces and tables of one run."""
    return f"{prefix}_{uuid.uuid4().hex[:10]}"
