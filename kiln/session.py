"""Spark session helpers shared by every job.

The library never creates folders of its own choosing on a cluster: lineage
cuts and job outputs live under the shared folder named by the session's
``spark.checkpoint.dir`` (or ``kiln.output.dir`` for outputs), and each run
writes into a fresh sub-folder so nothing written earlier is ever replaced.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "kiln.output.dir"

# Settings the jobs are tuned for: adaptive execution re-plans joins and
# partition counts from runtime sizes and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "kiln",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster; fails when none is set."""
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
        if path:
            spark.sparkContext.setCheckpointDir(path)
            path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; iterative jobs need a shared folder "
            "to cut their lineage")
    return path


def output_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's output of job ``name``.

    The root is ``kiln.output.dir`` when set, otherwise an ``outputs`` folder
    beside the checkpoints. The run id makes the folder new, so writes never
    overwrite earlier results.
    """
    root = spark.conf.get(OUTPUT_DIR_CONF, None)
    if not root:
        root = checkpoint_dir(spark).rstrip("/") + "/outputs"
    return f"{root.rstrip('/')}/{name}/{uuid.uuid4().hex}"
