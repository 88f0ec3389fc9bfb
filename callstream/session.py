"""Session settings and shared working folders.

Jobs in this package compute in UTC: windows, rendered times and parsed time
text all assume it. Durable state (stream checkpoints, lineage cuts, job
outputs written for later reads) lives under the folder the cluster names in
``spark.checkpoint.dir``; a local session without one gets a private folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC, which every job here assumes."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Set ``key`` for the jobs that run inside the block, and put the session's own value back."""
    previous = spark.conf.getAll.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)


def shared_root(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints and intermediate tables.

    The folder comes from ``spark.checkpoint.dir`` (the SparkContext checkpoint
    folder or the session setting). On a local master with neither set, a
    private folder is made and registered so that later calls reuse it; on a
    cluster the setting is required, because a machine-local folder would not
    survive the loss of an executor.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get(_CHECKPOINT_KEY, None) or sc.getConf().get(_CHECKPOINT_KEY, None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {_CHECKPOINT_KEY} to a folder on shared storage; "
                "callstream keeps stream checkpoints and lineage cuts there"
            )
        root = tempfile.mkdtemp(prefix="callstream-")
        spark.conf.set(_CHECKPOINT_KEY, root)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared root for one run of a job."""
    return f"{shared_root(spark)}/callstream/{name}-{uuid.uuid4().hex[:12]}"


def is_local_path(path: str) -> bool:
    return "://" not in path or path.startswith("file:")


def local_path(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` inside a folder of Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def table_is_single_file(tables_dir: str, name: str) -> bool:
    """True when the table is stored as one Parquet file rather than a folder."""
    path = table_path(tables_dir, name)
    return is_local_path(path) and os.path.isfile(local_path(path))
