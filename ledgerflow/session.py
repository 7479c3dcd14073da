"""Session settings and shared scratch space.

The library never creates or stops a session on its own; callers pass one
in. ``build_session`` is a convenience for command-line runs and tests that
applies the settings the jobs are tuned for: adaptive execution (runtime
broadcast decisions from measured sizes, partition coalescing and splitting
of skewed join partitions) and a pinned time zone.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs rely on at scale. Adaptive execution re-plans joins from
# measured stage sizes: a side that turns out small is broadcast, and a
# shuffle partition far larger than its peers (one hot account can hold a
# third of all postings) is split across several tasks.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "128MB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128MB",
    "spark.sql.files.maxPartitionBytes": "128MB",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None,
    app_name: str = "ledgerflow",
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with ``RECOMMENDED_CONF`` applied.

    ``shuffle_partitions`` is the initial shuffle width; adaptive execution
    coalesces it down at run time, so on a large cluster set it high
    (thousands) and let the advisory partition size decide.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the session names for checkpoints and scratch data.

    Read from the session: the context's checkpoint directory, else
    ``spark.checkpoint.dir`` (which is then registered with the context so
    ``DataFrame.checkpoint`` can use it). Only a local-mode session without
    either gets a fresh temporary folder; on a cluster a missing setting is
    an error, because machine-local folders are not visible to every
    executor.
    """
    context = spark.sparkContext
    current = context.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not context.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
            )
        configured = tempfile.mkdtemp(prefix="ledgerflow-checkpoints-")
    context.setCheckpointDir(configured)
    return context.getCheckpointDir().rstrip("/")


def scratch_folder(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the checkpoint root for one run's outputs."""
    return f"{checkpoint_root(spark)}/ledgerflow/{label}-{uuid.uuid4().hex}"
