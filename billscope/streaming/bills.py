"""Bill streams: current versions, monthly spend, late versions, daily spend."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from billscope import schemas
from billscope.functions import is_object_id, utc_date
from billscope.plans.incremental import IncrementalSpend
from billscope.sinks.appended import AppendedTables

LATE = StructType([
    StructField("_id", schemas.BILLS["_id"].dataType),
    StructField("updatedAt", schemas.BILLS["updatedAt"].dataType),
    StructField("societyId", schemas.BILLS["societyId"].dataType),
    StructField("createdAt", schemas.BILLS["createdAt"].dataType),
    StructField("landedAt", schemas.BILLS["landedAt"].dataType),
])

DEFAULT_LATENESS = timedelta(hours=72)


def bill_stream(spark: SparkSession, landing: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Landed bill copies as a stream, a few files per micro-batch."""
    return (spark.readStream.schema(schemas.BILLS)
            .option("maxFilesPerTrigger", max_files_per_trigger).parquet(landing))


class LateVersions:
    """Per bill version (_id, updatedAt), its earliest landing time.  Batches add the
    versions they bring; late ones are selected on read."""

    def __init__(self, spark: SparkSession, root: str):
        self.tables = AppendedTables(spark, root, {"versions": (LATE, None)})

    @staticmethod
    def _first(copies: DataFrame) -> DataFrame:
        return copies.groupBy("_id", "updatedAt").agg(
            F.min("landedAt").alias("landedAt"), F.first("societyId").alias("societyId"), F.first("createdAt").alias("createdAt"))

    def apply(self, batch_id: str, copies: DataFrame) -> bool:
        return self.tables.apply(batch_id, lambda write: write("versions", self._first(copies)))

    def compact(self) -> int:
        return self.tables.compact({"versions": self._first})

    def late(self, lateness: timedelta = DEFAULT_LATENESS) -> DataFrame:
        v = self._first(self.tables.read("versions"))
        delay = (F.unix_micros("landedAt") - F.unix_micros("createdAt")) / F.lit(3.6e9)
        society = F.when(is_object_id("societyId"), F.lower("societyId")).otherwise(F.col("societyId"))
        return v.where(F.col("createdAt").isNotNull()
                       & (F.col("landedAt") > F.col("createdAt") + F.lit(lateness))).select(
            "_id", "updatedAt", society.alias("societyId"), "createdAt", "landedAt",
            delay.cast(DoubleType()).alias("delay_hours"))


def run_bill_stream(spark: SparkSession, landing: str, state_root: str, checkpoint: str,
                    max_files_per_trigger: int = 1, compact_every: int = 16) -> tuple[IncrementalSpend, LateVersions]:
    """Consume every file available in ``landing`` and stop.  Each
    micro-batch updates the bill versions, monthly spend cells and late
    versions exactly once; rerunning on the same checkpoint resumes.  Every
    ``compact_every`` micro-batches, the small files they left are merged."""
    spend = IncrementalSpend(spark, f"{state_root}/spend")
    late = LateVersions(spark, f"{state_root}/late")

    def apply(batch: DataFrame, batch_id: int) -> None:
        spend.apply(str(batch_id), batch)
        late.apply(str(batch_id), batch)
        if batch_id % compact_every == compact_every - 1:
            spend.compact()
            late.compact()

    query = (bill_stream(spark, landing, max_files_per_trigger).writeStream
             .foreachBatch(apply).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return spend, late


def daily_spend_stream(bills: DataFrame, close_after: str = "3 days") -> DataFrame:
    """Daily spend per account from a bill stream with bounded state.

    Event time is ``createdAt``; a day is closed once the watermark (latest
    createdAt seen minus ``close_after``) passes its end, and bills for a
    closed day are dropped.  Each bill id counts once (its first version
    seen within the watermark), so state holds only open days and recent
    ids; the exact, revision-aware answer is the batch daily spend.
    """
    valid = bills.where(F.col("createdAt").isNotNull() & is_object_id("societyId"))
    deduped = valid.withWatermark("createdAt", close_after).dropDuplicatesWithinWatermark(["_id"])
    per_day = deduped.groupBy(F.lower("societyId").alias("societyId"),
                              F.window("createdAt", "1 day").alias("day_window")).agg(
        F.count(F.lit(1)).alias("bills"),
        F.coalesce(F.sum("price.amount"), F.lit(0)).cast(schemas.AMOUNT).alias("amount"))
    return per_day.select("societyId", utc_date(F.col("day_window.start")).alias("day"), "bills", "amount")


def run_daily_spend_stream(spark: SparkSession, landing: str, out: str, checkpoint: str,
                           close_after: str = "3 days", max_files_per_trigger: int = 1) -> None:
    """Append closed days to a Parquet table at ``out`` (file sink, exactly
    once through its own commit log)."""
    query = (daily_spend_stream(bill_stream(spark, landing, max_files_per_trigger), close_after)
             .writeStream.outputMode("append").format("parquet")
             .option("path", out).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
