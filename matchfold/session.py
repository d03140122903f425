"""Session helpers: building a session and finding shared scratch space.

Jobs that cut lineage or write intermediate tables use the folder the cluster names in
``spark.checkpoint.dir``. It is read from the session; :func:`ensure_checkpoint_dir` only
fills it in when it is unset (local runs and tests).
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Streaming state (current player state, dedup keys) lives on local disk, not executor heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "matchfold",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder of this session.

    Taken from the session (``spark.checkpoint.dir``). Only a local session without one gets a
    fresh folder of its own; a cluster session without one gets None.
    """
    found = spark.sparkContext.getCheckpointDir()
    if found:
        return found
    conf = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get("spark.checkpoint.dir")
    if conf:
        spark.sparkContext.setCheckpointDir(conf)
        return spark.sparkContext.getCheckpointDir()
    if spark.sparkContext.master.startswith("local"):
        return ensure_checkpoint_dir(spark)
    return None


def require_checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder, or an error saying that jobs need one."""
    found = checkpoint_dir(spark)
    if found is None:
        raise RuntimeError("spark.checkpoint.dir is not set; these jobs need a shared folder to cut lineage")
    return found


def ensure_checkpoint_dir(spark: SparkSession, fallback: str | None = None) -> str:
    """Return the session's checkpoint folder; set ``fallback`` (or a fresh local folder) if unset.

    Only local runs reach the fallback: on a cluster ``spark.checkpoint.dir`` names shared storage.
    """
    found = spark.sparkContext.getCheckpointDir()
    if found:
        return found
    path = fallback or tempfile.mkdtemp(prefix="matchfold-ckpt-")
    spark.sparkContext.setCheckpointDir(path)
    return spark.sparkContext.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared checkpoint folder for one run's tables."""
    base = require_checkpoint_dir(spark)
    return f"{base.rstrip('/')}/matchfold/{name}-{uuid.uuid4().hex[:12]}"
