"""CRM responses as a stream, upserted into an organisation table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import (
    BooleanType, IntegerType, LongType, StringType, StructField, StructType, TimestampType,
)

from billscope import schemas
from billscope.plans.crm import merge_org_copies, org_copies, org_table
from billscope.sinks.batches import BatchTables
from billscope.sources.crm import parse_crm_responses

ORG_BUCKETS = 16
ORG_FIELDS = ("name", "cf_society", "company_status", "cf_golive", "cf_contract_end", "cf_churn", "manager_name", "update_time")
RANK = StructType([StructField("has_update", BooleanType()), StructField("update_time", StringType()),
                   StructField("run_at", TimestampType()), StructField("fetched_at", TimestampType())])
ORGS = StructType([
    StructField("bucket", IntegerType()), StructField("org_id", LongType()),
    *[StructField(c, StringType()) for c in ORG_FIELDS],
    StructField("rank", RANK),
    StructField("first_seen", TimestampType()), StructField("last_seen", TimestampType()),
])
RUNS = StructType([StructField("run_at", TimestampType()), StructField("run_day", StringType())])
#: What a merge did to the stored organisations.
MERGES = StructType([StructField("batch", StringType()), StructField("run_at", TimestampType()),
                     *[StructField(c, LongType()) for c in ("added", "changed", "unchanged", "absent", "stored")]])
REFUSALS = StructType([StructField("batch", StringType()), StructField("refused", LongType()),
                       StructField("unparsable", LongType())])


class OrganisationTable:
    """Organisations keyed by id (hash buckets), the runs seen, and, per batch,
    the refused calls and what the merge changed."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = ORG_BUCKETS):
        self.buckets = buckets
        self.tables = BatchTables(spark, root, {
            "orgs": (ORGS, "bucket"), "runs": (RUNS, "run_day"), "refusals": (REFUSALS, "batch"),
            "merges": (MERGES, "batch")})

    def apply(self, batch_id: str, responses: DataFrame) -> bool:
        return self.tables.apply(batch_id, lambda: self._merge(batch_id, responses))

    def _merge(self, batch_id: str, responses: DataFrame) -> dict[str, DataFrame]:
        t = self.tables
        copies = org_copies(responses).withColumns({
            "first_seen": F.col("run_at"), "last_seen": F.col("run_at"),
            "bucket": F.pmod(F.xxhash64("org_id"), F.lit(self.buckets)).cast("int")})
        batch = merge_org_copies(copies).withColumn(
            "bucket", F.pmod(F.xxhash64("org_id"), F.lit(self.buckets)).cast("int"))
        stored = t.read("orgs", t.touched(batch, "bucket"))
        orgs = merge_org_copies(stored.unionByName(batch.select(*ORGS.fieldNames()))).withColumn(
            "bucket", F.pmod(F.xxhash64("org_id"), F.lit(self.buckets)).cast("int"))
        parsed = parse_crm_responses(responses)
        runs = parsed.where("accepted").select("run_at").distinct() \
            .withColumn("run_day", F.date_format("run_at", "yyyy-MM-dd"))
        days = t.touched(runs, "run_day")
        runs = t.read("runs", days).unionByName(runs).distinct()
        refusals = parsed.agg(F.count_if(~F.col("accepted") & ~F.col("parse_failed")).alias("refused"),
                              F.count_if(F.col("parse_failed")).alias("unparsable")) \
            .select(F.lit(batch_id).alias("batch"), "refused", "unparsable")
        return {"orgs": orgs, "runs": runs, "refusals": refusals, "merges": self._changes(batch_id, batch, stored, orgs)}

    def _changes(self, batch_id: str, batch: DataFrame, stored: DataFrame, merged: DataFrame) -> DataFrame:
        """How many of the batch's organisations are new, altered or as before, and
        how many of all stored ones it lacks."""
        def fields(df: DataFrame, name: str) -> DataFrame:
            return df.select(F.col("org_id").alias(f"{name}_id"), F.struct(*ORG_FIELDS).alias(name))

        old, new = fields(stored, "old"), fields(merged, "new")
        run = batch.select("org_id", "last_seen").join(new, F.col("org_id").eqNullSafe(F.col("new_id"))) \
            .join(old, F.col("org_id").eqNullSafe(F.col("old_id")), "left")
        known, same = F.col("old").isNotNull(), F.col("old").eqNullSafe(F.col("new"))
        before = self.tables.read("orgs").select(F.count(F.lit(1))).scalar()
        return run.agg(F.max("last_seen").alias("run_at"), F.count_if(~known).alias("added"),
                       F.count_if(known & ~same).alias("changed"),
                       F.count_if(known & same).alias("unchanged")) \
            .select(F.lit(batch_id).alias("batch"), "run_at", "added", "changed", "unchanged",
                    (before - F.col("changed") - F.col("unchanged")).alias("absent"), (before + F.col("added")).alias("stored"))

    def merges(self) -> DataFrame:
        """One row per merged batch: organisations added, changed, unchanged, absent
        from the batch, and stored after it."""
        return self.tables.read("merges")

    def organisations(self) -> DataFrame:
        latest = self.tables.read("runs").select(F.max("run_at")).scalar()
        return org_table(self.tables.read("orgs"), latest)

    def refusals(self) -> DataFrame:
        return self.tables.read("refusals")


def run_crm_stream(spark: SparkSession, landing: str, state_root: str, checkpoint: str,
                   max_files_per_trigger: int = 1) -> OrganisationTable:
    """Consume every response file available in ``landing`` and stop."""
    table = OrganisationTable(spark, state_root)
    stream = (spark.readStream.schema(schemas.CRM_RESPONSES)
              .option("maxFilesPerTrigger", max_files_per_trigger).parquet(landing))
    query = (stream.writeStream.foreachBatch(lambda df, i: table.apply(str(i), df))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return table
