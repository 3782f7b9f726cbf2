"""Readers for the raw inputs of a load: extract lines, drop listing, run log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthstar.functions.cleaning import VALUE_COLUMNS


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A Parquet table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Raw extract lines: ``source_path`` plus the fourteen value columns, all text."""
    df = read_table(spark, folder, "subscription_extract")
    return df.select("source_path", *[F.col(c).cast("string") for c in VALUE_COLUMNS])


def read_drop_files(spark: SparkSession, folder: str) -> DataFrame:
    """The drop-area listing: ``path``, ``modified_at`` (UTC) and ``size_bytes``."""
    return read_table(spark, folder, "drop_files").select("path", "modified_at", "size_bytes")


def read_load_runs(spark: SparkSession, folder: str) -> DataFrame:
    """The scheduler's log of load requests."""
    return read_table(spark, folder, "load_runs").select(
        "run_id", "run_date", "requested_at", "status", "finished_step")
