"""Spend kept current batch by batch instead of recomputed.

State, in an :class:`~billscope.sinks.appended.AppendedTables` folder:

* ``versions``: bill versions that were the current one when they came, with the
  version they replaced, partitioned by the leading hex digits of ``_id``.  Document
  ids start with their creation time, so a batch looks up earlier versions in a few
  recent buckets;
* ``months`` and ``days``: what each batch changed in the spend of an account and
  month, and of an account, day and bill type.

A batch of landed copies is reduced to the latest version per ``_id``.  Those newer
than the stored version are added, and their spend, less that of the versions they
replace, goes to the changes.  Reading adds the changes up.

Copies move between tasks once: they are dealt out by bucket, compared there and
written from there.
"""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from billscope import schemas
from billscope.functions import object_id_key, utc_date, utc_month
from billscope.operators.versions import latest_versions
from billscope.plans.bills import SPEND_CUTOFF, SUMMARY_BILL_TYPE, label_accounts, spend_rows
from billscope.plans.quality import daily_layout
from billscope.sinks.appended import AppendedTables
from billscope.sinks.tables import store_table, write_table

#: Leading characters of ``_id`` that name a bucket of the bill-version
#: state.  Three hex digits of an id's creation time span about 12 days.
ID_PREFIX = 3
#: Rows of one bucket that one task compares and writes, about.
PART_ROWS = 500_000
#: Groups of ids in which the rows of a bucket are counted.
ID_GROUPS = 64

_SPENT = ["type", "societyId", "createdAt", "price"]
VERSIONS = StructType([StructField("bucket", StringType()), *schemas.BILLS.fields,
                       StructField("replaced", StructType([schemas.BILLS[c] for c in _SPENT]))])
_CHANGE = [StructField("amount", schemas.AMOUNT), StructField("bills", LongType())]
MONTHS = StructType([StructField("key", StringType()), StructField("yearMonth", StringType()), *_CHANGE])
DAYS = StructType([StructField("societyId", StringType()), StructField("day", DateType()), StructField("t", StringType()), *_CHANGE])


def id_bucket(prefix: int = ID_PREFIX) -> F.Column:
    """Bucket of a document id: its first ``prefix`` characters, lower-cased."""
    return F.lower(F.substring("_id", 1, prefix))


def _sum(changes: DataFrame) -> DataFrame:
    """Changes added up per key; those that cancel out are left out."""
    keys = [c for c in changes.columns if c not in ("amount", "bills")]
    return changes.groupBy(*keys).agg(F.sum("amount").cast(schemas.AMOUNT).alias("amount"), F.sum("bills").alias("bills")) \
        .where("amount <> 0 or bills <> 0")


def _latest(versions: DataFrame) -> DataFrame:
    return latest_versions(versions.drop("replaced"), "_id", "updatedAt")


def _id_group(groups: int) -> F.Column:
    return F.pmod(F.xxhash64("_id"), F.lit(groups))


def _bucket_rows(versions: DataFrame) -> tuple[Counter, bool]:
    """Rows per bucket, and whether so many share a few ids that copies must be reduced
    before they are dealt out.  Bounded by the calendar: one bucket is some days of ids."""
    counts = versions.groupBy("bucket", _id_group(ID_GROUPS)).agg(F.count(F.lit(1)).alias("n")).collect()
    rows = Counter()
    for r in counts:
        rows[r.bucket] += r.n
    return rows, max((r.n for r in counts), default=0) > PART_ROWS


def _dealt(versions: DataFrame, rows: Counter) -> DataFrame:
    """``versions`` with all rows of an id in one task and few tasks per bucket, so that a
    bucket gets few files; ``part`` numbers its tasks."""
    parts = -(-max(rows.values(), default=1) // PART_ROWS)
    return versions.withColumn("part", _id_group(parts)).repartition("bucket", "part")


class IncrementalSpend:
    """Spend state under ``root``, updated one batch at a time."""

    def __init__(self, spark: SparkSession, root: str, prefix: int = ID_PREFIX):
        self.prefix = prefix
        self.tables = AppendedTables(spark, root, {"versions": (VERSIONS, "bucket"), "months": (MONTHS, None), "days": (DAYS, None)})

    def apply(self, batch_id: str, copies: DataFrame, high_water=None) -> bool:
        """Merge a batch of landed bill copies; a committed batch is a no-op."""
        return self.tables.apply(batch_id, lambda write: self._merge(copies, write), high_water)

    def _merge(self, copies: DataFrame, write: Callable[[str, DataFrame], DataFrame]) -> None:
        copies = copies.select(*schemas.BILLS.fieldNames()).withColumn("bucket", id_bucket(self.prefix))
        rows, crowded = _bucket_rows(copies)
        stored = self.tables.read("versions").where(F.col("bucket").isin(list(rows))) \
            .join(copies.select("_id"), "_id", "left_semi")
        if crowded:
            copies = latest_versions(copies, "_id", "updatedAt")
        came = copies.select("bucket", "_id", F.struct(*schemas.BILLS.fieldNames()[1:]).alias("copy"))
        held = stored.select("bucket", "_id", F.col("updatedAt").alias("before"), F.struct(*_SPENT).alias("replaced"))
        newest = _dealt(came.unionByName(held, allowMissingColumns=True), rows).groupBy("bucket", "part", "_id").agg(
            F.bool_or(F.col("copy").isNotNull()).alias("came"), F.max_by("copy", "copy.updatedAt").alias("copy"),
            F.max("before").alias("before"), F.max_by("replaced", "before").alias("replaced"))
        added = write("versions", newest.where("came and (before is null or copy.updatedAt > before)").select("bucket", "_id", "copy.*", "replaced"))
        now = added.select(*_SPENT, F.lit(1).alias("sign"))
        gone = added.where("replaced is not null").select("replaced.*", F.lit(-1).alias("sign"))
        changed = now.unionByName(gone).select(
            "type", object_id_key("societyId").alias("key"), "createdAt", F.col("sign").cast("long").alias("bills"),
            (F.coalesce("price.amount", F.lit(0)) * F.col("sign")).alias("amount")).where("key is not null and createdAt is not null")
        spend = changed.where((F.col("type") == SUMMARY_BILL_TYPE) & (F.col("createdAt") > F.lit(SPEND_CUTOFF)))
        write("months", _sum(spend.select("key", utc_month("createdAt").alias("yearMonth"), "amount", "bills")))
        write("days", _sum(changed.select(F.col("key").alias("societyId"), utc_date("createdAt").alias("day"),
                                          F.coalesce("type", F.lit("(null)")).alias("t"), "amount", "bills")))

    def compact(self) -> int:
        """Merge the files of small batches; returns how many batches were merged."""
        def newest(versions: DataFrame) -> DataFrame:
            # Each folder holds an id at most once, so few rows share one.
            dealt = _dealt(versions.drop("replaced"), _bucket_rows(versions)[0])
            fields = schemas.BILLS.fieldNames()[1:]
            return dealt.groupBy("bucket", "part", "_id").agg(F.max_by(F.struct(*fields), "updatedAt").alias("v")) \
                .select("bucket", "_id", "v.*", F.lit(None).cast(VERSIONS["replaced"].dataType).alias("replaced"))

        return self.tables.compact({
            "versions": newest,
            "months": _sum, "days": _sum})

    def monthly_spend(self, societies: DataFrame) -> DataFrame:
        """The monthly spend table of the current state."""
        months = _sum(self.tables.read("months")).where("bills > 0").select("key", "yearMonth", F.col("amount").alias("totalAmount"))
        return spend_rows(label_accounts(months, societies))

    def daily_spend(self) -> DataFrame:
        """Spend per account and day of the current state, revisions included."""
        return daily_layout(_sum(self.tables.read("days")).where("bills > 0").withColumnRenamed("bills", "n"))

    def current_versions(self) -> DataFrame:
        return _latest(self.tables.read("versions").drop("bucket"))


def backfill_months(spark: SparkSession, table_path: str, recomputed: DataFrame,
                    first: str, last: str) -> None:
    """Replace the months ``first``..``last`` (inclusive, ``YYYY-MM``) of a
    monthly spend table partitioned by ``yearMonth`` with ``recomputed``
    rows; months outside the range are not touched, and months inside it
    without recomputed rows end up empty.

    The range is computed once and stored, however many months it spans; one
    write then replaces all months that have rows.  Months left without any are
    emptied by an ``INSERT OVERWRITE`` of no rows, through a temporary external
    table, so that Spark itself clears the partition.
    """
    in_range = F.col("yearMonth").between(first, last)
    rows = store_table(recomputed.where(in_range), "backfill")
    held = spark.read.parquet(table_path).where(in_range).select(F.col("yearMonth").cast("string")).distinct()
    emptied = [r[0] for r in held.join(rows.select("yearMonth").distinct(), "yearMonth", "left_anti").collect()]
    write_table(rows, table_path, ["yearMonth"], dynamic=True)
    if not emptied:
        return
    name = f"backfill_{uuid.uuid4().hex}"
    fields = [f for f in recomputed.schema.fields if f.name != "yearMonth"]
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
    nothing = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()})" for f in fields)
    spark.sql(f"CREATE TABLE {name} ({ddl}, yearMonth string) USING parquet "
              f"PARTITIONED BY (yearMonth) LOCATION '{table_path}'")
    try:
        for month in emptied:
            spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION (yearMonth = '{month}') SELECT {nothing} WHERE false")
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
