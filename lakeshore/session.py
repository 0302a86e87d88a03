"""Session helpers shared by the jobs.

Jobs never create sessions themselves; they take one as an argument. The
helpers here only read settings from a session and give the command line
and tests a sensible local session.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(app_name: str = "lakeshore", cores: int | str = "*",
                  shuffle_partitions: int = 8) -> SparkSession:
    """A local session with the settings the jobs are written for."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    The folder is visible to every executor, so checkpoints and staged
    tables written there survive the loss of an executor. When the setting
    is unset, the SparkContext's checkpoint directory is taken. Without
    either, a local run gets a temporary folder, recorded as the setting, and
    a cluster an error, since its machines share no temporary folder. The
    folder is the SparkContext's checkpoint directory from then on, so
    ``DataFrame.checkpoint()`` writes there.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("Set spark.checkpoint.dir to a folder that all executors share")
        base = tempfile.mkdtemp(prefix="lakeshore-ckpt-")
        spark.conf.set("spark.checkpoint.dir", base)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(base)
    return base


def shared_work_dir(spark: SparkSession) -> str:
    """A fresh, not yet existing folder under the shared checkpoint folder."""
    return os.path.join(checkpoint_root(spark).rstrip("/"), f"work-{uuid.uuid4().hex}")
