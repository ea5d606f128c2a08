"""Session settings the message transforms rely on, and where jobs keep their state.

The JSON rules of the service need two SQL settings that are off by default:
repeated keys must parse (the last value wins, at the first position) and map
building must keep the last value instead of failing. Times are UTC.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.mapKeyDedupPolicy": "LAST_WIN",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings every transform in this package assumes; cheap and idempotent."""
    for key, value in REQUIRED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


@contextmanager
def session_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Settings for what is started inside the block; the session has its own again afterwards."""
    before = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def state_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables: the cluster's spark.checkpoint.dir.

    Jobs keep stream checkpoints, sink topics and result tables below it, so that
    they survive the loss of any executor and can be resumed from another host.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and re.match(r"local(\[|$)", spark.sparkContext.master):
        # One process on one machine: a folder of its own is as shared as any.
        root = tempfile.mkdtemp(prefix="quayside-state-")
        spark.sparkContext.setCheckpointDir(root)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder (HDFS, S3, ...) "
            "before running jobs that keep state"
        )
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder below the state root for one run of a job."""
    return f"{state_root(spark)}/quayside/{job}/{uuid.uuid4().hex}"
