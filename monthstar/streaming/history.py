"""Customer type-2 history maintained as a stream of staged months.

A producer (the staging step of the load) writes each month's staged
customer rows to a folder and then drops a small manifest file
``{"run_date": ..., "path": ...}`` into the manifest folder, so a month
becomes visible only once it is complete.  The stream reads manifests one per
trigger and applies each named month, whole, with the same rule as the batch
history (``operators.scd2.apply_batch``):

* the history after month R is written as ``history/customer/as_of=R`` and the
  month is then recorded in ``history/applied``;
* the previous version is the latest applied month before R, so replaying a
  batch after a failure recomputes the same version instead of applying the
  month twice, and months are never skipped because the stream's checkpoint
  only advances past a manifest once its batch has finished.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from monthstar import schemas
from monthstar.operators.gates import gate
from monthstar.operators.scd2 import CUSTOMER, apply_batch
from monthstar.streaming.folders import FolderStore

MANIFEST_SCHEMA = "run_date date, path string"
APPLIED_SCHEMA = "run_date date, versions bigint"


class HistoryBatchApplier:
    """``foreachBatch`` handler applying each manifest's month in run-date order."""

    def __init__(self, spark: SparkSession, store_root: str):
        self.spark = spark
        self.store = FolderStore(spark, store_root)

    def applied(self) -> list[dt.date]:
        log = self.store.read(APPLIED_SCHEMA, "history", "applied")
        return sorted(r.run_date for r in log.select("run_date").collect())

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        for m in sorted(batch.collect(), key=lambda r: r.run_date):
            self.apply_month(m.run_date, m.path)

    def apply_month(self, run_date: dt.date, path: str) -> None:
        done = [d for d in self.applied() if d < run_date]
        later = [d for d in self.applied() if d > run_date]
        if later:
            raise ValueError(f"month {run_date} arrived after {later[0]} was applied")
        prev = done[-1] if done else None
        staged = self.spark.read.schema(schemas.STAGED_CUSTOMER).parquet(path)
        gate(staged, "staged customer", ["customer_id"], ["customer_id"])
        before = self.store.version(schemas.CUSTOMER_HISTORY, "history/customer", prev)
        after, added = apply_batch(before, staged, run_date, CUSTOMER)
        written = self.store.write_version(after, "history/customer", run_date)
        versions = written.where(F.col("record_date") == F.lit(run_date)).count()
        (self.spark.createDataFrame([(versions,)], "versions bigint")
         .write.mode("overwrite")
         .parquet(self.store.path("history", "applied", f"run_date={run_date.isoformat()}")))


def start_history_stream(spark: SparkSession, manifest_dir: str, store_root: str,
                         checkpoint_location: str) -> StreamingQuery:
    """Start applying staged months as their manifests arrive."""
    manifests = (spark.readStream.schema(MANIFEST_SCHEMA).option("maxFilesPerTrigger", "1")
                 .json(manifest_dir))
    return (manifests.writeStream.foreachBatch(HistoryBatchApplier(spark, store_root))
            .option("checkpointLocation", checkpoint_location).start())


def streamed_history(spark: SparkSession, store_root: str) -> DataFrame:
    """The customer history after the last applied month."""
    applier = HistoryBatchApplier(spark, store_root)
    done = applier.applied()
    return applier.store.version(schemas.CUSTOMER_HISTORY, "history/customer",
                                 done[-1] if done else None)
