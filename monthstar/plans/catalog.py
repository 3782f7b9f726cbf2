"""Declaring the warehouse: six layers and fifteen typed tables.

Tables are Parquet folders under a warehouse root; declaring one writes an
empty table with its schema (and partition column, where it has one), so the
first load and every reader agree on names and types before any data exists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthstar.schemas import WAREHOUSE_TABLES

CATALOG_SCHEMA = ("layer string, table_name string, location string, columns string, "
                  "partitioned_by string, key_columns string")


def declare_tables(spark: SparkSession, root: str) -> DataFrame:
    """Write every table empty under ``root`` and return the catalog of what was declared."""
    rows = []
    for layer, tables in WAREHOUSE_TABLES.items():
        for name, (schema, partitions, keys) in tables.items():
            location = f"{root.rstrip('/')}/{layer}/{name}"
            empty = spark.createDataFrame([], schema)
            for p in partitions:
                empty = empty.withColumn(p, F.lit(None).cast("date"))
            writer = empty.write.mode("overwrite")
            if partitions:
                writer = writer.partitionBy(*partitions)
            writer.parquet(location)
            cols = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields)
            rows.append((layer, name, location, cols, ", ".join(partitions), ", ".join(keys)))
    return spark.createDataFrame(rows, CATALOG_SCHEMA)


def check_extract_columns(extract: DataFrame) -> list[str]:
    """Landing input columns missing from a raw extract table (empty when it fits)."""
    needed = [f.name for f in WAREHOUSE_TABLES["landing"]["extract"][0].fields
              if f.name != "record_date"]
    return [c for c in ["source_path", *needed] if c not in extract.columns]
