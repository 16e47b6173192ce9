"""Where jobs keep what they write: the shared folder named by the session.

Jobs that persist a table (a curve, a quarantine, a CSV report) or cut lineage
write below the folder the cluster configures as ``spark.checkpoint.dir``.  It
must be reachable from every executor, so the library never falls back to a
machine-local temporary folder; a session without it is an error.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

OUTPUT_ROOT_CONF = "rebuy.output.dir"
# A partitioned write sorts a task's rows by folder only from this many folders on.
OPEN_FOLDERS = 4


def shared_folder(spark: SparkSession) -> str:
    """Return the shared folder: ``rebuy.output.dir`` if set, else the checkpoint dir."""
    explicit = spark.conf.get(OUTPUT_ROOT_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    folder = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        raise RuntimeError(
            "no shared folder: set spark.checkpoint.dir (or rebuy.output.dir) to a folder "
            "that every executor can reach"
        )
    return folder.rstrip("/")


def output_path(spark: SparkSession, name: str, run_id: str | None = None) -> str:
    """A fresh folder for one run of job ``name`` below the shared folder."""
    return f"{shared_folder(spark)}/rebuy-output/{name}/{run_id or uuid.uuid4().hex}"


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Let ``settings`` hold for the jobs started inside the block, then put the former ones back."""
    former = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in former.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def write_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the table read back.

    Reading back cuts the lineage, so later steps start from the written files.
    With ``partition_by``, a task that meets only a few folders keeps a file open in
    each, so it does not hold all of its rows in memory to sort them by folder.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        with session_settings(df.sparkSession, {"spark.sql.maxConcurrentOutputFileWriters": str(OPEN_FOLDERS)}):
            writer.partitionBy(*partition_by).parquet(path)
    else:
        writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def scale_settings(input_bytes: int, partition_bytes: int = 256 << 20) -> dict[str, str]:
    """Session settings for running the jobs over ``input_bytes`` of fact data.

    Shuffle partitions are sized so each holds about ``partition_bytes`` of
    the input (AQE then coalesces the small ones and splits skewed join
    partitions); scans read splits of the same size.  Broadcasts stay under a
    fixed threshold that Spark checks against each table's size, so a member
    table that has grown past it is joined by shuffle instead.
    """
    partitions = max(200, -(-int(input_bytes) // partition_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.autoBroadcastJoinThreshold": str(64 << 20),
        "spark.sql.parquet.filterPushdown": "true",
    }
