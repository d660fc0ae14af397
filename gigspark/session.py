"""Session helpers: a configured SparkSession and the shared folder jobs write to."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.driver.memory": "8g",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "gigspark",
                  conf: dict[str, str] | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting names storage every executor can reach, and must be set. Only a
    local session gets a fresh local folder without it.
    """
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        root = spark.conf.get("spark.checkpoint.dir", None)
        if not root and not re.match(r"local(\[|$)", sc.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        sc.setCheckpointDir(root or tempfile.mkdtemp(prefix="gigspark-checkpoint-"))
    return sc.getCheckpointDir().rstrip("/")


def output_dir(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A new folder for one run of ``job`` under ``gigspark.output.dir`` or the checkpoint root."""
    base = spark.conf.get("gigspark.output.dir", None) or f"{checkpoint_root(spark)}/gigspark-output"
    return f"{base.rstrip('/')}/{job}/{run_id or uuid.uuid4().hex}"
