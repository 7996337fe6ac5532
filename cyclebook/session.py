"""Session settings the jobs rely on, and the shared folder for stored state."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the session zone to UTC and keep adaptive execution on.

    Timestamps in the feeds are UTC instants; local business times are
    derived explicitly from them, never from the session zone.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, from spark.checkpoint.dir.

    It holds checkpoints and the stores of loads run without an explicit
    location.  The setting must name storage every executor can reach.
    """
    conf = spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
    if not conf:
        try:
            conf = spark.conf.get(CHECKPOINT_CONF)
        except Exception:
            conf = None
    current = spark.sparkContext.getCheckpointDir()
    if conf:
        if not current:
            spark.sparkContext.setCheckpointDir(conf)
        return conf
    if current:
        return current
    raise RuntimeError(f"{CHECKPOINT_CONF} is not set: name a shared folder for checkpoints")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    base = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(base)
    return base


def new_store_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the shared folder for one run's stores."""
    return os.path.join(shared_dir(spark), "cyclebook-stores", f"{label}-{uuid.uuid4().hex}")
