"""Published reports brought up to date from newly landed data.

A refresh merges the bills landed since the last one into the stored spend state and
keeps the CRM responses of the latest fetch run, so no history is read again.  It
writes the published tables to a new folder, compares each with the one published
before, and then records the time and the folder, which makes them the current ones.
A refresh stopped at any point has changed nothing that readers see; run again, it
gives the same tables.

Folders of earlier refreshes stay, with the rows that each refresh changed.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Row, SparkSession, functions as F
from pyspark.sql.types import StringType, StructField, StructType

from billscope.plans import accounts, consumption, crm, merged
from billscope.plans.incremental import IncrementalSpend
from billscope.plans.publish import MAIN, workbook_tables
from billscope.sinks.tables import path_exists, write_named_table, write_table
from billscope.sources import read_billings, read_bills, read_crm_responses, read_societies
from billscope.sources.csv import read_csv_table

REPORT = "name string, rows_before bigint, rows_after bigint, removed bigint, added bigint"


def row_changes(before: DataFrame, after: DataFrame, together: str | None = None) -> DataFrame:
    """Rows that occur more or less often in ``after`` than in ``before``, whatever
    their order, with ``copies``: how many were added, or removed if negative.

    ``together`` names a column with few rows per value, which mostly follow each other
    in the tables and resemble each other.  They are then shuffled side by side, which
    compresses to a fraction."""
    signed = after.withColumn("copies", F.lit(1)).unionByName(before.withColumn("copies", F.lit(-1)))
    if together:
        signed = signed.repartition(together)
    return signed.groupBy(*(f"`{c}`" for c in after.columns)).agg(F.sum("copies").alias("copies")).where("copies <> 0")


class ReportRefresh:
    """The published reports under ``root`` and the state that keeps them current.
    One refresh runs at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.spend = IncrementalSpend(spark, f"{self.root}/spend")

    def _log(self) -> DataFrame:
        return self.spark.read.schema(f"at string, folder string, {REPORT}").json(f"{self.root}/_refreshes")

    def last(self) -> Row | None:
        """Time (``at``, as text that sorts) and ``folder`` of the current tables."""
        if not path_exists(self.spark, f"{self.root}/_refreshes"):
            return None
        return self._log().orderBy(F.desc("at")).select("at", "folder").first()

    def _read(self, folder: str, group: str, name: str) -> DataFrame:
        """A published table as text, as its readers see it."""
        path = f"{self.root}/{folder}/{group}/{name}"
        header = self.spark.read.option("header", True).csv(path).columns
        return read_csv_table(self.spark, path, StructType([StructField(c, StringType()) for c in header]))

    def table(self, name: str) -> DataFrame:
        """A current published table, all columns as text."""
        return self._read(self.last().folder, MAIN, name)

    def changes(self, name: str) -> DataFrame:
        """What the last refresh changed in a table: see :func:`row_changes`."""
        return self.spark.read.parquet(f"{self.root}/{self.last().folder}/changes/{name}")

    def refresh(self, source_root: str, at: datetime) -> DataFrame:
        """Bring the tables to what was landed up to ``at`` (with a time zone), whose
        date is the day of the alerts, and return per table its rows before and after
        and how many were removed and added.  Accounts and billing entities are taken as
        they are.  A refresh to the time of the last one alters nothing and returns its
        report again; one to an earlier time is refused.
        """
        at = at.astimezone(timezone.utc)
        stamp, last = at.strftime("%Y%m%dT%H%M%S.%f"), self.last()
        if last is None or last.at != stamp:
            ahead = [e.batch for e in self.spend.tables.log() if e.batch.startswith("upto-") and e.batch > f"upto-{stamp}"]
            if ahead:
                raise ValueError(f"the spend state is ahead of {stamp}: {max(ahead)}")
            self._publish(source_root, at, stamp, last)
        return self._log().where(F.col("at") == stamp).select("name", "rows_before", "rows_after", "removed", "added")

    def _publish(self, source_root: str, at: datetime, stamp: str, last: Row | None) -> None:
        spark, folder = self.spark, f"published-{uuid.uuid4().hex}"
        societies = read_societies(spark, source_root)

        def landed(df: DataFrame, column: str) -> DataFrame:
            df = df.where(F.col(column) <= F.lit(at))
            if last:
                since = datetime.strptime(last.at, "%Y%m%dT%H%M%S.%f").replace(tzinfo=timezone.utc)
                df = df.where(F.col(column) > F.lit(since))
            return df

        def stored(df: DataFrame, name: str) -> DataFrame:
            write_table(df, f"{self.root}/{folder}/{name}")
            return spark.read.schema(df.schema).parquet(f"{self.root}/{folder}/{name}")

        self.spend.apply(f"upto-{stamp}", landed(read_bills(spark, source_root), "landedAt"), at)
        spend = stored(self.spend.monthly_spend(societies), "monthly_spend")
        responses = landed(read_crm_responses(spark, source_root), "fetched_at")
        if last:
            responses = responses.unionByName(spark.read.schema(responses.schema).parquet(f"{self.root}/{last.folder}/crm_responses"))
        responses = stored(responses.where(F.col("run_at") == crm.latest_run(responses)), "crm_responses")

        report = merged.merged_report(consumption.consumption_report(spend), accounts.account_base(societies), crm.crm_portfolio(responses))
        tables = workbook_tables(
            report, accounts.negotiated_rates(societies), consumption.inactivity_alerts(spend, at.date()),
            accounts.billing_entities(societies), accounts.inactive_entities(read_billings(spark, source_root), societies))[MAIN]
        rows = []
        for name, df in tables.items():
            after, _ = write_named_table(df, f"{self.root}/{folder}/{MAIN}", name)
            now = self._read(folder, MAIN, name)
            before = self._read(last.folder, MAIN, name) if last else now.limit(0)
            copies = F.col("copies")
            account = "societyId" if "societyId" in now.columns else None
            removed, added = stored(row_changes(before, now, account), f"changes/{name}").agg(
                F.coalesce(F.sum(F.greatest(-copies, F.lit(0))), F.lit(0)), F.coalesce(F.sum(F.greatest(copies, F.lit(0))), F.lit(0))).first()
            rows.append((stamp, folder, name, after + removed - added, after, removed, added))
        spark.createDataFrame(rows, f"at string, folder string, {REPORT}").coalesce(1) \
            .write.mode("overwrite").json(f"{self.root}/_refreshes/refresh={stamp}")
