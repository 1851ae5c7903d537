"""Session helpers: a tuned SparkSession and the shared folder for written tables."""

from __future__ import annotations

import hashlib
import os
import re
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC day boundaries, adaptive execution for
# skewed engines and datastores, and no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}

OUTPUT_ROOT_CONF = "spark.permsearch.outputRoot"


def build_session(app_name: str = "permsearch", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    The setting is read from the session.  Only when it is unset, as in a
    local test session, a private folder is created and registered.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if not current:
        current = spark.conf.get("spark.checkpoint.dir", None)
        if not current and not re.fullmatch(r"local(\[[^-]*\])?", sc.master):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        if not current:
            current = tempfile.mkdtemp(prefix="permsearch-ckpt-")
        sc.setCheckpointDir(current)
        current = sc.getCheckpointDir() or current
    return current


def output_root(spark: SparkSession) -> str:
    """Root folder for tables the jobs write.

    ``spark.permsearch.outputRoot`` wins; otherwise a sub-folder of the shared
    checkpoint folder, which every executor can reach.
    """
    root = spark.conf.get(OUTPUT_ROOT_CONF, None)
    if root:
        return root.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/permsearch-tables"


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the output root for one run of a job."""
    return f"{output_root(spark)}/{name}/{uuid.uuid4().hex}"


def shared_path(spark: SparkSession, name: str, tables_dir: str) -> str:
    """The folder under the output root that all runs over the tables in ``tables_dir`` share under ``name``."""
    return f"{output_root(spark)}/{name}/{hashlib.md5(tables_dir.rstrip('/').encode()).hexdigest()}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so that Python file APIs can use the path."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    return os.path.abspath(path) if not path.startswith("/") else path
