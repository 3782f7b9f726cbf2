"""Stable surrogate keys: 1, 2, 3, ... in a given order, without a single-task window.

A global ``row_number()`` over an unpartitioned window moves every row into
one task.  Instead rows are range-partitioned and sorted on the order columns,
each row gets its position inside its partition, the table is written to the
checkpoint folder as Parquet (so positions and partition sizes come from
one materialisation and survive executor loss), and each partition's start is the
running total of the sizes of the partitions before it.  The size table has
one row per partition, so joining it back is a broadcast of a known size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from monthstar.session import write_to_scratch

_POSITION_BITS = 33  # monotonically_increasing_id keeps the row position in the low 33 bits


def _partitions_for(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def sequence_keys(df: DataFrame, order_cols: list[str], key_name: str,
                  offset: int | Column = 0, partitions: int | None = None) -> DataFrame:
    """Add ``key_name`` = offset + 1, 2, 3, ... following ``order_cols`` ascending.

    ``order_cols`` must identify rows uniquely, so the numbering is the same on
    every run.  ``offset`` is usually the largest key already given out, so
    existing keys never change and new keys continue after them.
    """
    n = partitions or _partitions_for(df)
    ranged = (df.repartitionByRange(n, *order_cols)
              .sortWithinPartitions(*order_cols)
              .withColumn("_seq_id", F.monotonically_increasing_id()))
    fixed = write_to_scratch(ranged, "sequence")
    part = F.shiftright("_seq_id", _POSITION_BITS)
    position = F.col("_seq_id") - F.shiftleft(part, _POSITION_BITS)
    tagged = fixed.withColumn("_seq_part", part).withColumn("_seq_pos", position)
    sizes = tagged.groupBy("_seq_part").agg(F.count("*").alias("_seq_n"))
    before = Window.orderBy("_seq_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_seq_part",
                          F.coalesce(F.sum("_seq_n").over(before), F.lit(0)).alias("_seq_start"))
    offset_col = offset if isinstance(offset, Column) else F.lit(offset)
    keyed = tagged.join(F.broadcast(starts), "_seq_part", "inner")
    key = (offset_col + F.col("_seq_start") + F.col("_seq_pos") + F.lit(1)).cast("bigint")
    return keyed.withColumn(key_name, key).drop("_seq_id", "_seq_part", "_seq_pos", "_seq_start")
