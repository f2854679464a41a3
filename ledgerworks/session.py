"""Spark session settings the jobs rely on, and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job assumes: exact decimals fail loudly, dates are not shifted by
# the machine's zone, and the adaptive planner may re-plan joins and coalesce or
# split shuffle partitions from runtime sizes (skewed companies included).
RECOMMENDED_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Joins keyed on (company, employee, period) may reuse a partitioning on
    # (company, employee): both keys are fine-grained, so the lines keep the one
    # shuffle they had when de-duplicated.
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    "spark.sql.parquet.datetimeRebaseModeInWrite": "CORRECTED",
    "spark.sql.parquet.int96RebaseModeInWrite": "CORRECTED",
}


def shuffle_conf(input_bytes: int, cores: int, partition_bytes: int = 256 << 20) -> dict[str, str]:
    """Shuffle settings sized for ``input_bytes`` of input on ``cores`` executor cores.

    The initial number of shuffle partitions gives each about ``partition_bytes``
    of the input (at least two waves of tasks over all cores); adaptive execution then merges small partitions towards the
    advisory size and splits skewed ones, so a company holding a third of the
    rows does not end up in one task.
    """
    partitions = max(2 * cores, -(-input_bytes // partition_bytes))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes // 2),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(partition_bytes),
        "spark.sql.files.maxPartitionBytes": str(min(partition_bytes, 128 << 20)),
    }


def build_session(master: str | None = None, app_name: str = "ledgerworks",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with :data:`RECOMMENDED_CONF` applied.

    On a cluster leave ``master`` unset so the launcher decides; pass
    ``spark.checkpoint.dir`` in ``extra`` pointing at shared storage, and the
    result of :func:`shuffle_conf` for the size of the input.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def apply_conf(spark: SparkSession) -> None:
    """Apply the runtime-settable part of :data:`RECOMMENDED_CONF` to a live session."""
    for key, value in RECOMMENDED_CONF.items():
        try:
            spark.conf.set(key, value)
        except Exception:  # static settings cannot change on a live session
            pass


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Stored tables, stream checkpoints and lineage cuts go below it, so any
    executor (and a restarted driver) can reach them.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(for example an object-store or HDFS folder)")
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder below :func:`checkpoint_root` for one run."""
    return f"{checkpoint_root(spark)}/ledgerworks/{name}-{uuid.uuid4().hex[:12]}"
