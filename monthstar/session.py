"""Spark session settings and shared scratch folders."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

_SMALL_ROW_GROUP = 4 << 20


def build_session(master: str | None = None, app_name: str = "monthstar",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the warehouse relies on.

    UTC session time (file modification times and run dates are read in UTC),
    adaptive execution for runtime re-planning, skew-join splitting, and the
    web UI off.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        "spark.ui.enabled": "false",
        # Small inputs split by row group so every core types extract lines;
        # large files split at maxPartitionBytes as usual.
        "spark.sql.files.openCostInBytes": str(1 << 20),
        # The JVM never compiles methods over 8,000 bytes; typing a whole line makes one.
        "spark.sql.codegen.hugeMethodLimit": "8000",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Written tables that cut lineage and warehouse folders for one run live
    under it, because every executor can reach it.  Raises when unset: a
    machine-local folder is not a safe default on a cluster.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder")
    return root.rstrip("/")


def new_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/monthstar-{purpose}-{uuid.uuid4().hex[:12]}"


def write_to_scratch(df: DataFrame, purpose: str, by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` once as Parquet under the checkpoint root and read it back.

    Rows are kept apart by the columns ``by``, so that a filter on them reads only what it needs.
    Small row groups then let many tasks share what is left.

    Cuts lineage like ``checkpoint()`` but computes ``df`` only once (an
    unpersisted checkpoint runs its input twice), and the written table
    survives the loss of any executor.
    """
    path = new_scratch_folder(df.sparkSession, purpose)
    writer = df.write.partitionBy(*by).option("parquet.block.size", _SMALL_ROW_GROUP) if by else df.write
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
