"""Session settings the jobs rely on, and the shared work folder.

Jobs that cut lineage or keep streaming state write under the folder the
cluster names in ``spark.checkpoint.dir``.  The library reads that setting and
never invents a machine-local folder; callers (tests, the command line) set it
when it is unset.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder of this session, or None when unset."""
    sc = spark.sparkContext
    found = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if found:
        return found.rstrip("/")
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        sc.setCheckpointDir(conf)
        return conf.rstrip("/")
    return None


def require_checkpoint_dir(spark: SparkSession) -> str:
    """The checkpoint folder; in local mode an unset one becomes a fresh scratch folder.

    On a cluster an unset folder is an error: a machine-local folder would not
    survive the loss of the machine, which is what checkpoints are for.
    """
    found = checkpoint_dir(spark)
    if found:
        return found
    if spark.sparkContext.master.startswith("local"):
        import tempfile

        scratch = tempfile.mkdtemp(prefix="tickfold-checkpoints-")
        spark.sparkContext.setCheckpointDir(scratch)
        return checkpoint_dir(spark) or scratch
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
    )


def work_path(spark: SparkSession, purpose: str) -> str:
    """A new folder under the checkpoint folder, unique to this call."""
    return f"{require_checkpoint_dir(spark)}/tickfold-{purpose}-{uuid.uuid4().hex[:12]}"


def recommended_conf() -> dict[str, str]:
    """Settings the jobs are tuned for; callers merge them into their session."""
    return {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        "spark.ui.enabled": "false",
    }
