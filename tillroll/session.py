"""Session settings the warehouse relies on, and the shared folder for state.

Every time in the warehouse is UTC, so parsing, calendar days and month
labels must not depend on the machine's zone: ``configure`` pins it.

Jobs that write (loads, landing, streams) put their tables in a folder under
``spark.checkpoint.dir``, the shared location a cluster names for durable
intermediate state. On a local master with no such setting a fresh folder is
created and registered, which is what tests rely on; on a cluster the setting
is required, because a machine-local folder would not survive executor loss.
"""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def configure(spark: SparkSession) -> SparkSession:
    """Pin the session zone to UTC and keep adaptive execution on."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    return spark


def utc_literal(moment: dt.datetime) -> Column:
    """A UTC time as a timestamp column, whatever zone the machine is in."""
    return F.lit(moment if moment.tzinfo else moment.replace(tzinfo=dt.timezone.utc)).cast("timestamp")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for written state, from ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    configured = spark.conf.get(_CHECKPOINT_KEY, None) or sc.getConf().get(_CHECKPOINT_KEY, None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"{_CHECKPOINT_KEY} is not set; point it at a shared folder (HDFS, object store) "
            "so written tables survive the loss of an executor"
        )
    folder = tempfile.mkdtemp(prefix="tillroll-")
    sc.setCheckpointDir(folder)
    spark.conf.set(_CHECKPOINT_KEY, folder)
    return folder


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, never-used folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/tillroll/{label}-{uuid.uuid4().hex[:12]}"
