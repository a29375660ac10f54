"""Session settings and the shared storage root for stored tables and checkpoints."""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution re-plans joins from runtime sizes
# (broadcast only when the materialised side is small, sort-merge otherwise) and splits
# skewed join partitions; timestamps are zone-less, so the session zone only matters for
# the few instant-typed inputs.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Streaming deduplication keeps one entry per request id: keep that state in RocksDB
    # (local disk plus checkpoint) rather than on the executor heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Remove checkpointed intermediates once their DataFrames are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "leadtime",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings.

    On a cluster leave ``master`` unset so the launcher decides, and size
    ``shuffle_partitions`` to the data (about 128-256 MB of shuffle per partition).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


_LOCAL_ROOTS: dict[str, str] = {}

# Optional session setting naming the folder for stored tables; it can be changed on a
# running session, unlike ``spark.checkpoint.dir``.
STORE_ROOT_CONF = "spark.leadtime.store.root"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    The cluster's setting always wins.  Only a local session without one gets a fresh
    private folder, so tests and notebooks work out of the box; a cluster session
    without the setting is an error, because a machine-local folder would not be
    visible to other executors.
    """
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example an object-store or HDFS path) before running jobs")
    app = spark.sparkContext.applicationId
    if app not in _LOCAL_ROOTS:
        _LOCAL_ROOTS[app] = tempfile.mkdtemp(prefix="leadtime-")
    return _LOCAL_ROOTS[app]


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` usable and return the shared root."""
    root = checkpoint_root(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root + "/rdd")
    return root


def store_root(spark: SparkSession) -> str:
    """Default folder for stored tables (delivery table, splits, logs, models).

    ``spark.leadtime.store.root`` when set, else ``leadtime-store`` inside the shared
    checkpoint folder.
    """
    root = ensure_checkpoint_dir(spark)
    configured = spark.conf.get(STORE_ROOT_CONF, None)
    return configured.rstrip("/") if configured else root + "/leadtime-store"


def content_key(*parts: object) -> str:
    """A short stable key naming a stored table after the inputs it was built from.

    The library version is part of the key, so a table built by an older release is
    never mistaken for the current build's output.
    """
    from leadtime import __version__
    text = "|".join([__version__] + [os.path.abspath(p) if isinstance(p, str) and os.path.exists(p)
                                     else str(p) for p in parts])
    return hashlib.sha1(text.encode("utf-8")).hexdigest()[:16]
