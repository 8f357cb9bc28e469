"""The scheduled end-to-end run.

Each step writes its table under ``<out_root>/<as_of>/<step>`` and then a
one-row manifest with the rows it wrote.  Later steps read the written
tables, which cuts lineage between steps.  A restarted run skips every step
whose manifest exists for the same ``as_of``, so it redoes only unfinished
work and ends with the same outputs.
"""

from __future__ import annotations

import traceback
from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession, functions as F

from billscope.plans import accounts, bills, consumption, crm, merged, publish
from billscope.sinks.tables import path_exists, write_table
from billscope.sources import read_billings, read_bills, read_crm_responses, read_societies

STEPS = (
    "monthly_spend", "consumption_report", "inactivity_alerts", "account_base",
    "negotiated_rates", "billing_entities", "inactive_entities", "crm_portfolio",
    "merged_report", "publish_workbooks",
)

#: How a run ended.
OUTCOME = "as_of date, status string, failed_step string, error string"


class NightlyRun:
    """One run of every report for ``as_of``, from the landed tables in
    ``source_root`` to tables under ``out_root``."""

    def __init__(self, spark: SparkSession, source_root: str, out_root: str, as_of: date,
                 current_bills: str | None = None):
        """``current_bills`` optionally names the landed current-bill table
        (written by :func:`billscope.jobs.land_bills`); monthly spend is then
        read from it instead of reducing the raw bill copies again."""
        self.spark = spark
        self.source_root = source_root
        self.current_bills = current_bills
        self.as_of = as_of
        self.root = f"{out_root.rstrip('/')}/{as_of.isoformat()}"

    def table(self, step: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/{step}")

    def _manifest(self, step: str) -> str:
        return f"{self.root}/_steps/{step}"

    def committed_rows(self, step: str) -> int | None:
        """Rows recorded by a finished step, or None if it has not finished."""
        path = self._manifest(step)
        if not path_exists(self.spark, f"{path}/_SUCCESS"):
            return None
        row = self.spark.read.schema("step string, rows bigint").json(path).first()
        return None if row is None else int(row["rows"])

    def _commit(self, step: str, rows: int) -> None:
        self.spark.createDataFrame([(step, rows)], "step string, rows bigint") \
            .coalesce(1).write.mode("overwrite").json(self._manifest(step))

    def _compute(self, step: str) -> Callable[[], int]:
        s, src = self.spark, self.source_root

        def save(df: DataFrame) -> int:
            return write_table(df, f"{self.root}/{step}")

        steps = {
            "monthly_spend": lambda: save(self._monthly_spend()),
            "consumption_report": lambda: save(consumption.consumption_report(self.table("monthly_spend"))),
            "inactivity_alerts": lambda: save(consumption.inactivity_alerts(self.table("monthly_spend"), self.as_of)),
            "account_base": lambda: save(accounts.account_base(read_societies(s, src))),
            "negotiated_rates": lambda: save(accounts.negotiated_rates(read_societies(s, src))),
            "billing_entities": lambda: save(accounts.billing_entities(read_societies(s, src))),
            "inactive_entities": lambda: save(accounts.inactive_entities(read_billings(s, src), read_societies(s, src))),
            "crm_portfolio": lambda: save(crm.crm_portfolio(read_crm_responses(s, src))),
            "merged_report": lambda: save(merged.merged_report(
                self.table("consumption_report"), self.table("account_base"), self.table("crm_portfolio"))),
            "publish_workbooks": self._publish,
        }
        return steps[step]

    def _monthly_spend(self) -> DataFrame:
        societies = read_societies(self.spark, self.source_root)
        if self.current_bills:
            return bills.monthly_spend_from_current(self.spark.read.parquet(self.current_bills), societies)
        return bills.monthly_spend(read_bills(self.spark, self.source_root), societies)

    def _publish(self) -> int:
        report = publish.publish_workbooks(
            self.spark, f"{self.root}/published", self.table("merged_report"),
            self.table("negotiated_rates"), self.table("inactivity_alerts"),
            self.table("billing_entities"), self.table("inactive_entities"))
        write_table(report.coalesce(1), f"{self.root}/publish_workbooks")
        return int(report.agg({"rows": "sum"}).first()[0] or 0)

    def run(self, stop_after: str | None = None) -> DataFrame:
        """Run (or resume) every step in order; stop at the first failure.

        ``stop_after`` ends the run after that step, as a stop would.
        Returns one row per step: step, status ('ok', 'failed', 'not_run')
        and rows written.  The run's final status, and the step and full text
        of an error, are written beside the step manifests; see :meth:`notice`.
        """
        results, failed, fault = [], False, (None, None)
        for step in STEPS:
            if failed:
                results.append((step, "not_run", None))
                continue
            rows = self.committed_rows(step)
            if rows is None:
                try:
                    rows = self._compute(step)()
                    self._commit(step, rows)
                except Exception:  # the step's outcome is reported, not raised
                    failed, fault = True, (step, traceback.format_exc())
                    results.append((step, "failed", None))
                    continue
            results.append((step, "ok", rows))
            if step == stop_after:
                failed = None
                break
        out = self.spark.createDataFrame(results, "step string, status string, rows bigint")
        status = "failed" if failed else ("stopped" if failed is None else "ok")
        self.spark.createDataFrame([(self.as_of, status, *fault)], OUTCOME) \
            .coalesce(1).write.mode("overwrite").json(f"{self.root}/_run")
        return out

    def notice(self) -> DataFrame:
        """What to tell the operators about the last run: ``status``, the
        ``failed_step`` (null without one) and ``error``, the whole error text
        or 'OK'.  A run stopped on purpose has not succeeded."""
        return self.spark.read.schema(OUTCOME).json(f"{self.root}/_run").select(
            F.when(F.col("status") == "ok", "✅ Success").otherwise("❌ Failed").alias("status"), "failed_step",
            F.when(F.col("status") == "ok", "OK").otherwise(F.coalesce("error", "status")).alias("error"))
