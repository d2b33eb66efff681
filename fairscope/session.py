"""Session construction and the shared folder for written results."""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession

# Settings that every audit job relies on: UTC calendar months, adaptive
# execution (coalescing small shuffles, splitting skewed join partitions),
# Arrow for the few pandas-backed steps and RocksDB for streaming state.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "fairscope", conf: dict | None = None) -> SparkSession:
    """A session with the audit defaults; ``conf`` entries override them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The folder the cluster shares for checkpoints and written tables, the same in every session.

    It is the one configured as ``spark.checkpoint.dir``, or else given to
    ``SparkContext.setCheckpointDir``.  Only a local-mode session without
    either gets a fresh temporary folder, since there every task sees the
    same disk.
    """
    sc = spark.sparkContext
    found = sc.getConf().get("spark.checkpoint.dir", None)
    if found:
        return found.rstrip("/")
    if not sc.getCheckpointDir():
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="fairscope-"))
    # Spark puts a new folder for each session under the one it was given.
    return sc.getCheckpointDir().rstrip("/").rpartition("/")[0]


def output_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared folder, e.g. ``output_path(spark, "audit", "report")``."""
    return "/".join([shared_dir(spark), *parts])


def job_path(spark: SparkSession, job: str, source: str, *parts: str) -> str:
    """Output folder of ``job`` run on input ``source``: one per (job, input), replaced on rerun."""
    tag = hashlib.sha1(source.encode()).hexdigest()[:12]
    return output_path(spark, job, tag, *parts)
