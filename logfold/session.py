"""Session settings and working folders shared by the jobs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark import cloudpickle
from pyspark.sql import SparkSession

import logfold

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def prepare_session(spark: SparkSession) -> SparkSession:
    """Pin the settings every job relies on.

    Times are rendered and parsed in UTC, and streaming state lives in
    RocksDB so that keyed state can grow beyond memory and the
    ``transformWithState`` operators are available. The package's Python
    functions (pandas folds and stateful functions) are shipped to the
    workers by value, so executors need not have the package installed.
    """
    cloudpickle.register_pickle_by_value(logfold)
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    provider = "spark.sql.streaming.stateStore.providerClass"
    if spark.conf.get(provider, None) != ROCKSDB_PROVIDER:
        spark.conf.set(provider, ROCKSDB_PROVIDER)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    It is read from ``spark.checkpoint.dir`` (or the context's checkpoint
    folder). Only a local-mode session without one gets a temporary
    folder; on a cluster a machine-local folder would not survive the loss
    of an executor, so the setting is required there.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="logfold-")
        spark.sparkContext.setCheckpointDir(root)
        spark.conf.set("spark.checkpoint.dir", root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/logfold/{job}/{uuid.uuid4().hex}"
