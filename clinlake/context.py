"""Run context and session helpers shared by every job."""

from __future__ import annotations

import tempfile
import uuid
from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.sql import SparkSession

# The first day the initial load asks for (``_lastUpdated=ge2026-07-01``).
INITIAL_LOAD_DATE = datetime(2026, 7, 1, tzinfo=timezone.utc)

# The four resource types the pipeline extracts, in the order it runs them.
RESOURCES = ("Patient", "Encounter", "Observation", "Condition")


def utc_now() -> datetime:
    return datetime.now(timezone.utc)


@dataclass(frozen=True)
class RunContext:
    """Identity and clock of one pipeline run.

    The clock is read once, so every row written by the run carries the same
    ``run_ts`` however many tasks or partitions produce it.
    """

    run_ts: datetime
    run_id: str = field(default="")

    @classmethod
    def start(cls, run_ts: datetime | None = None, run_id: str | None = None) -> "RunContext":
        ts = run_ts or utc_now()
        if ts.tzinfo is None:
            ts = ts.replace(tzinfo=timezone.utc)
        return cls(run_ts=ts, run_id=run_id or f"run-{int(ts.timestamp())}")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the filesystem that Spark reads it from.

    A path without a scheme belongs to the session's default filesystem.
    Checking first avoids probing with a read that fails, which Spark would
    report to every registered query listener.
    """
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).exists(target)


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone so dates and instants do not depend on the host."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the cluster's shared checkpoint location.

    Jobs that must materialise intermediate tables (archives, batch files,
    layer tables) write here, never to a machine-local temporary folder.  In
    local mode, where driver and executors share one machine, a missing
    setting is filled with a fresh folder of this session; on a cluster a
    missing setting is an error.
    """
    sc = spark.sparkContext
    base = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if not base and sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="clinlake-"))
        base = sc.getCheckpointDir()
    if not base:
        raise RuntimeError(
            "no shared folder configured: set spark.checkpoint.dir "
            "(or SparkContext.setCheckpointDir) to a location every executor can reach"
        )
    return f"{base.rstrip('/')}/clinlake/{purpose}-{uuid.uuid4().hex[:12]}"


def configure_for_scale(spark: SparkSession, input_bytes: int, partition_bytes: int = 128 << 20) -> dict:
    """Size shuffles and scans for an input of ``input_bytes``; returns what it set.

    Only runtime SQL options are touched: AQE with skew-join splitting and
    partition coalescing, an initial shuffle width of one partition per
    ``partition_bytes`` of input (AQE coalesces what turns out smaller), and
    scan splits of the same size.
    """
    width = max(200, -(-input_bytes // partition_bytes))
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(width),
        "spark.sql.shuffle.partitions": str(width),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.session.timeZone": "UTC",
    }
    for key, value in conf.items():
        spark.conf.set(key, value)
    return conf
