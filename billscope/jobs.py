"""Batch jobs that land and publish tables.

Each job reads landed tables from ``source_root``, writes its outputs under
``out_root`` (overwriting whole tables, or whole month partitions), and
returns the rows written per table.  Rerunning a job over the same or more
landed rows gives the same tables as one run over all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from billscope.plans import bills, crm, crm_links, ingest
from billscope.sinks.tables import write_table
from billscope.sources import read_billings, read_bills, read_crm_responses, read_societies


def _out(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def land_bills(spark: SparkSession, source_root: str, out_root: str) -> dict[str, int]:
    """Current valid bills, partitioned by UTC month, and the quarantine of
    unusable current versions."""
    landed = read_bills(spark, source_root)
    return {
        "bills": write_table(bills.clean_bills(landed), _out(out_root, "bills"), ["month"]),
        "bill_quarantine": write_table(bills.bill_quarantine(landed), _out(out_root, "bill_quarantine")),
    }


def write_monthly_spend(spark: SparkSession, source_root: str, out_root: str) -> dict[str, int]:
    """Monthly spend partitioned by month, with the bills set aside for a
    malformed account id."""
    landed = read_bills(spark, source_root)
    spend = bills.monthly_spend(landed, read_societies(spark, source_root))
    return {
        "monthly_spend": write_table(spend, _out(out_root, "monthly_spend"), ["yearMonth"]),
        "bill_quarantine": write_table(bills.bill_quarantine(landed), _out(out_root, "bill_quarantine")),
    }


def land_societies(spark: SparkSession, source_root: str, out_root: str) -> dict[str, int]:
    """Typed accounts and the quarantine of documents with a bad id."""
    landed, quarantine = ingest.ingest_societies(read_societies(spark, source_root))
    return {
        "societies": write_table(landed, _out(out_root, "societies")),
        "society_quarantine": write_table(quarantine, _out(out_root, "society_quarantine")),
    }


def land_billings(spark: SparkSession, source_root: str, out_root: str) -> dict[str, int]:
    """Typed billing entities and their counts per reference state."""
    landed = ingest.ingest_billings(read_billings(spark, source_root), read_societies(spark, source_root))
    rows = write_table(landed, _out(out_root, "billings"))
    stored = spark.read.parquet(_out(out_root, "billings"))
    counts = write_table(ingest.ref_state_counts(stored), _out(out_root, "billing_ref_states"))
    return {"billings": rows, "billing_ref_states": counts}


def land_crm_pages(spark: SparkSession, source_root: str, out_root: str) -> dict[str, int]:
    """Flattened organisation copies, the per-run call audit (refused calls
    and unparsable bodies counted apart) and the count of latest-run
    organisations without a usable account link."""
    responses = read_crm_responses(spark, source_root)
    return {
        "crm_pages": write_table(crm.crm_pages(responses), _out(out_root, "crm_pages")),
        "crm_call_audit": write_table(crm.crm_response_audit(responses), _out(out_root, "crm_call_audit")),
        "crm_unlinked": write_table(crm_links.unlinked_org_count(responses), _out(out_root, "crm_unlinked")),
    }


def merge_organisations(spark: SparkSession, table: str, batch_id: str, responses: DataFrame) -> DataFrame:
    """Merge the CRM responses of a fetch run into the organisation table stored
    under ``table`` and return it.  A batch merged before changes nothing."""
    from billscope.streaming.crm import OrganisationTable

    organisations = OrganisationTable(spark, table)
    organisations.apply(batch_id, responses)
    return organisations.organisations()


def merge_runs(spark: SparkSession, table: str, responses: DataFrame) -> DataFrame:
    """Merge every fetch run in ``responses`` into the organisation table stored under
    ``table``, oldest first, and return what each merge changed.  Runs merged before
    are skipped without reading their responses."""
    from billscope.plans.hindsight import fetch_runs
    from billscope.streaming.crm import OrganisationTable

    organisations = OrganisationTable(spark, table)
    for run in fetch_runs(responses):
        organisations.apply(run.strftime("run-%Y%m%dT%H%M%S.%f"), responses.where(F.col("run_at") == F.lit(run)))
    return organisations.merges().drop("batch")
