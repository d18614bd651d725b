"""Session settings the jobs rely on, and where they keep their own files."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job assumes: UTC wall clock for TIMESTAMP_NTZ arithmetic,
# adaptive execution for runtime join and partition choices, skew splitting.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Of repeated keys in a JSON object the last one counts.
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def build_session(master: str | None = None, app_name: str = "cartwheel",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings above applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.ui.enabled"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    for k, v in RECOMMENDED_CONF.items():
        spark.conf.set(k, v)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as named by the session.

    Jobs keep their stores, stream checkpoints and lineage cuts below it, so
    every executor can read them and they outlive a lost executor.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if re.fullmatch(r"local(\[[^\]]*\])?", spark.sparkContext.master):
        # One process runs everything, so any folder of this machine is shared.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="cartwheel-"))
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; name a shared folder for job state "
        "(for example with --conf spark.checkpoint.dir=hdfs:///shop/state)")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder below the shared checkpoint folder for one run."""
    return f"{shared_dir(spark)}/cartwheel/{purpose}-{uuid.uuid4().hex[:12]}"


def fresh_folder(spark: SparkSession, out_dir: str | None, purpose: str) -> str:
    """A folder no run has written yet: below `out_dir` when given, else
    below the shared checkpoint folder. Jobs write only into such folders,
    so they never replace or delete existing output."""
    if out_dir is None:
        return new_work_dir(spark, purpose)
    return f"{out_dir.rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"
