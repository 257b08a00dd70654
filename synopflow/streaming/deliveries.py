"""First deliveries: each observation once, though files repeat and redeliver it."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from synopflow.functions.records import record_digest
from synopflow.schema import COLUMN_NAMES
from synopflow.streaming.storage import list_names
from synopflow.streaming.watermarks import FILE_ORDER, PastWatermark

# Files come up to weeks late.
DELIVERY_DELAY_DAYS = 30
IDENTITY = ["digest", "observed_at"]


class FirstDeliveries(PastWatermark):
    """``foreachBatch`` sink that stores every record once, with ``observed_at`` and the ``delivered_by`` file that brought it first.

    Each micro-batch adds a folder to ``first/``, and one to ``aside_path`` for the rows without a time or behind the
    watermark at their file's arrival. Records are told apart by a digest of all fields. Those of earlier
    batches are looked up only as far back as the batch's first watermark.
    """

    def __init__(self, path: str, aside_path: str, delay_days: int = DELIVERY_DELAY_DAYS):
        super().__init__(path, delay_days * 24, self._store)
        self.aside_path = aside_path

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        """Parse the landed files once: watermarks, rows set aside and first deliveries are each found in a kept copy."""
        kept = batch.persist(StorageLevel.DISK_ONLY)
        try:
            self.judge(kept, batch_id)
        finally:
            kept.unpersist()

    def _store(self, timed: DataFrame, watermark: Column, batch_id: int) -> None:
        late = F.col("observed_at").isNull() | F.coalesce(F.col("observed_at") <= watermark, F.lit(False))
        record = [*COLUMN_NAMES, "delivered_by", "observed_at"]
        timed.where(late).select(*record).write.mode("overwrite").parquet(f"{self.aside_path}/batch={batch_id}")
        counted = timed.where(~late).withColumn("digest", record_digest())
        first = counted.groupBy(*IDENTITY).agg(F.min_by(F.struct(*COLUMN_NAMES, "delivered_by"), F.struct(*FILE_ORDER)).alias("record"))
        earlier = self._earlier(timed, batch_id)
        if earlier is not None:
            first = first.join(earlier, IDENTITY, "left_anti")
        first.select("record.*", *IDENTITY[::-1]).write.mode("overwrite").parquet(f"{self.path}/first/batch={batch_id}")

    def _earlier(self, timed: DataFrame, batch_id: int) -> DataFrame | None:
        """Digest and time of the records of earlier batches that can still come again."""
        spark = timed.sparkSession
        batches = [name for name in list_names(spark, f"{self.path}/first") if int(name.split("=")[1]) < batch_id]
        if not batches:
            return None
        seen = spark.read.parquet(*(f"{self.path}/first/{name}" for name in batches)).select(*IDENTITY)
        latest = self.latest.before(spark, batch_id)
        return seen if latest is None else seen.where(F.unix_micros("observed_at") > latest - self.delay)
