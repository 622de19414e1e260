"""Spark session settings and the shared work folder.

Everything the library writes (cleaned tables, exports, models, stream sinks and
their checkpoints) lives below one shared folder. On a cluster that folder is the
one named by ``spark.checkpoint.dir``, which every executor can reach; only when
that setting is absent (a local run or a test) does the library pick a folder of
its own.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

# Settings the jobs are written for: adaptive execution re-plans joins and
# partition counts from runtime sizes and splits skewed join partitions; all
# calendar arithmetic is in UTC.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "hirelens",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder of the cluster, from ``spark.checkpoint.dir``.

    A local session without the setting gets a new local folder, which becomes its
    checkpoint folder so that later calls agree on it. On a cluster the executors could
    not see such a folder, so the setting is required there.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="hirelens-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


# Version of what the jobs store (keyed logs, stream state and sinks). A release
# that changes a stored layout raises it, so jobs start in a fresh location
# instead of resuming from state they cannot read.
STORAGE_LAYOUT = "layout-6"


def output_path(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """A stable output location for a job over the tables in ``data_dir``.

    The location depends only on the input folder, the job and the storage
    layout, so a re-run replaces its own output instead of adding to it.
    """
    place = data_dir if "://" in data_dir else os.path.abspath(data_dir)
    tag = hashlib.sha1(place.encode("utf-8")).hexdigest()[:12]
    return "/".join([shared_dir(spark), "hirelens", STORAGE_LAYOUT, tag, *parts])
