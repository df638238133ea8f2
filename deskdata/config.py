"""Session conventions shared by every job.

All times in the data are UTC instants, and periods (days, weeks, months)
are UTC periods, so jobs pin the session time zone to UTC before they build
a plan. Jobs that write (sinks, streams, iterative algorithms) put their
output under the shared folder the cluster names in ``spark.checkpoint.dir``;
only when that is unset (a laptop or a test) do they create a local one.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession

DEFAULT_AS_OF = datetime(2025, 1, 1, tzinfo=timezone.utc)

# The fetch job's historical start: 2019-01-01T00:00:00Z as epoch seconds.
DEFAULT_START_TIME = 1546300800


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session time zone so dates and periods are UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint directory);
    when neither is set, makes a local folder and registers it, which is only
    right for single-machine sessions.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        jdir = sc._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        if not (sc.master == "local" or sc.master.startswith("local[")):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="deskdata-")
    jdir = sc._jsc.sc().getCheckpointDir()
    if not jdir.isDefined():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared root for one job run."""
    path = f"{shared_root(spark)}/deskdata/{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file:", ""), exist_ok=True)
    return path
