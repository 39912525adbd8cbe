"""Session settings the jobs rely on, and where they keep their own files."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def pin_utc(spark: SparkSession) -> SparkSession:
    """Make zoneless timestamps and date formatting mean UTC.

    Event times on the wire are UTC; without this, zoneless text and formatted
    output would follow the host's zone.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def parse_partitions(spark: SparkSession) -> int | None:
    """How many partitions jobs deal a stored log over before they parse it.

    Set by ``marketpulse.parse.partitions``; without it, logs are parsed as
    they are scanned, with no shuffle.
    """
    value = spark.conf.get("marketpulse.parse.partitions", None)
    return int(value) if value else None


def _configured_checkpoint_dir(spark: SparkSession) -> str | None:
    checkpoint_dir = spark.sparkContext.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        spark.sparkContext.setCheckpointDir(value)
        return spark.sparkContext.getCheckpointDir()
    return None


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Job outputs, stream checkpoints and lineage cuts live below it, so that a
    lost executor never takes state with it.  Only a local-mode session without
    the setting gets a fresh temporary folder of its own.
    """
    found = _configured_checkpoint_dir(spark)
    if found:
        return found.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a shared folder: stream checkpoints and "
            "job outputs must survive the loss of any executor"
        )
    local = tempfile.mkdtemp(prefix="marketpulse-")
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder below the shared folder for one run of ``job``."""
    return f"{shared_dir(spark)}/marketpulse/{job}/{uuid.uuid4().hex}"
