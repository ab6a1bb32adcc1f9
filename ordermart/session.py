"""Session helpers: shared scratch folders and a configured local session.

Jobs that store tables or streaming progress need a folder every executor can
reach.  They take it from the session's ``spark.checkpoint.dir``, which a
cluster points at shared storage; a machine-local temporary folder would be
lost with the executor that wrote it.  Each run gets a fresh sub-folder, so
concurrent or repeated runs never collide and nothing has to be deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; fails if none is configured."""
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set: point it at shared storage the executors can reach"
        )
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, default: str) -> str:
    """Use the configured checkpoint folder, or ``default`` where none is set (tests)."""
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        spark.conf.set(CHECKPOINT_CONF, default)
        root = default
    try:
        spark.sparkContext.setCheckpointDir(root)
    except Exception:
        pass
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/ordermart/{job}/{uuid.uuid4().hex}"


def local_session(app: str = "ordermart", cores: str = "*", shuffle_partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    """A local session configured like the cluster jobs expect (adaptive execution on)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
    )
    for k, v in (extra or {}).items():
        builder = builder.config(k, v)
    return builder.getOrCreate()
