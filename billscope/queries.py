"""Ready-to-run queries over a folder of landed tables.

Each function takes a session and the folder holding ``bills.parquet``,
``societies.parquet``, ``billings.parquet``, ``society_items.parquet`` and
``crm_responses.parquet``, and returns the report as a DataFrame (nothing is
collected).  Report parameters keep the project's defaults; call the functions
in :mod:`billscope.plans` directly to change them.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession, functions as F

from billscope.plans import (
    accounts, bills, consumption, crm, crm_links, entities, hindsight, history, ingest, master, merged, portfolio,
    quality,
)
from billscope.sources import (
    read_billings, read_bills, read_crm_responses, read_societies, read_society_items,
)

#: Reporting date of the packaged alert queries.
DEFAULT_AS_OF = date(2026, 6, 15)


def monthly_spend(spark: SparkSession, root: str) -> DataFrame:
    return bills.monthly_spend(read_bills(spark, root), read_societies(spark, root))


def ingest_bills(spark: SparkSession, root: str) -> DataFrame:
    return bills.clean_bills(read_bills(spark, root))


def bill_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return bills.bill_quarantine(read_bills(spark, root))


def consumption_report(spark: SparkSession, root: str) -> DataFrame:
    return consumption.consumption_report(monthly_spend(spark, root))


def consumption_report_pairs(spark: SparkSession, root: str) -> DataFrame:
    return consumption.consumption_report(monthly_spend(spark, root), with_pair_flag=True)


def inactivity_alerts(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    return consumption.inactivity_alerts(monthly_spend(spark, root), as_of)


def spend_variation(spark: SparkSession, root: str) -> DataFrame:
    return consumption.spend_variation(monthly_spend(spark, root))


def account_base(spark: SparkSession, root: str) -> DataFrame:
    return accounts.account_base(read_societies(spark, root))


def negotiated_rates(spark: SparkSession, root: str) -> DataFrame:
    return accounts.negotiated_rates(read_societies(spark, root))


def billing_entities(spark: SparkSession, root: str) -> DataFrame:
    return accounts.billing_entities(read_societies(spark, root))


def inactive_entities(spark: SparkSession, root: str) -> DataFrame:
    return accounts.inactive_entities(read_billings(spark, root), read_societies(spark, root))


def account_items(spark: SparkSession, root: str) -> DataFrame:
    return accounts.account_items(read_societies(spark, root), read_society_items(spark, root))


def crm_pages(spark: SparkSession, root: str) -> DataFrame:
    return crm.crm_pages(read_crm_responses(spark, root))


def crm_portfolio(spark: SparkSession, root: str) -> DataFrame:
    return crm.crm_portfolio(read_crm_responses(spark, root))


def merged_report(spark: SparkSession, root: str) -> DataFrame:
    return merged.merged_report(consumption_report(spark, root), account_base(spark, root),
                                crm_portfolio(spark, root))


def publishable_table(spark: SparkSession, root: str) -> DataFrame:
    return merged.publishable_table(merged_report(spark, root))


def merged_report_preview(spark: SparkSession, root: str) -> DataFrame:
    return merged.merged_report_preview(merged_report(spark, root))


def csv_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Billing entities staged as CSV in a fresh folder and read back."""
    from billscope.sinks.tables import fresh_folder, write_csv_table
    from billscope.sources.csv import read_csv_table

    entities = billing_entities(spark, root)
    path = fresh_folder(spark, "csv-round-trip")
    write_csv_table(entities, path)
    return read_csv_table(spark, path, entities.schema)


def publish_workbooks(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF, master_names: bool = False) -> DataFrame:
    """Publish the reports into a fresh output folder; rows and cells per table.
    With ``master_names``, accounts absent from the CRM are published with their names too."""
    from billscope.plans.publish import publish_workbooks as publish
    from billscope.sinks.tables import fresh_folder

    report = merged_report(spark, root)
    if master_names:
        report = merged.with_master_names(report, account_master(spark, root))
    return publish(spark, fresh_folder(spark, "published"), report,
                   negotiated_rates(spark, root), inactivity_alerts(spark, root, as_of),
                   billing_entities(spark, root), inactive_entities(spark, root))


def manager_workbooks(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Publish to every CRM manager the tables of their own accounts, into a fresh
    output folder; rows and accounts per manager and table."""
    from billscope.plans import publish
    from billscope.sinks.tables import fresh_folder

    tables = publish.workbook_tables(
        merged_report(spark, root), negotiated_rates(spark, root), inactivity_alerts(spark, root, as_of),
        billing_entities(spark, root), inactive_entities(spark, root))[publish.MAIN]
    managers = publish.account_managers(read_societies(spark, root), crm_portfolio(spark, root))
    return publish.publish_manager_workbooks(
        spark, fresh_folder(spark, "managers"), {name: tables[name] for name in publish.ACCOUNT_TABLES}, managers)


def nightly_run(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """The whole scheduled run into a fresh output folder; one row per step."""
    from billscope.plans.nightly import NightlyRun
    from billscope.sinks.tables import fresh_folder

    return NightlyRun(spark, root, fresh_folder(spark, "nightly"), as_of).run()


#: Landing times the packaged incremental and restatement queries split on.
DEFAULT_T0 = datetime(2026, 3, 1, tzinfo=timezone.utc)
DEFAULT_RESTATEMENT_CUT = datetime(2026, 6, 1, tzinfo=timezone.utc)


def incremental_monthly_spend(spark: SparkSession, root: str, t0: datetime = DEFAULT_T0,
                              t1: datetime | None = None) -> DataFrame:
    """Monthly spend state built from bills landed up to ``t0``, then merged
    with those landed in (t0, t1] (all later ones when ``t1`` is None)."""
    from billscope.plans.incremental import IncrementalSpend
    from billscope.sinks.tables import fresh_folder

    landed = read_bills(spark, root)
    state = IncrementalSpend(spark, fresh_folder(spark, "incremental-spend"))
    state.apply("upto-t0", landed.where(F.col("landedAt") <= F.lit(t0)), t0)
    later = landed.where(F.col("landedAt") > F.lit(t0))
    if t1 is not None:
        later = later.where(F.col("landedAt") <= F.lit(t1))
    state.apply("t0-t1", later, later.agg(F.max("landedAt")).first()[0])
    return state.monthly_spend(read_societies(spark, root))


def report_refresh(spark: SparkSession, root: str, t0: datetime = DEFAULT_RESTATEMENT_CUT,
                   t1: datetime = datetime(2026, 6, 15, tzinfo=timezone.utc)) -> DataFrame:
    """Reports published from what was landed up to ``t0``, refreshed to ``t1``: what
    changed in each."""
    from billscope.plans.refresh import ReportRefresh
    from billscope.sinks.tables import fresh_folder

    reports = ReportRefresh(spark, fresh_folder(spark, "reports"))
    reports.refresh(root, t0)
    return reports.refresh(root, t1)


def backfill_spend_months(spark: SparkSession, root: str, first: str = "2025-01",
                          last: str = "2025-12", t0: datetime = DEFAULT_T0) -> DataFrame:
    """A monthly spend table stored from bills landed up to ``t0``, with the
    months ``first``..``last`` recomputed from all bills."""
    from billscope.plans.incremental import backfill_months
    from billscope.sinks.tables import fresh_folder, write_table

    path = fresh_folder(spark, "spend-table")
    landed, societies = read_bills(spark, root), read_societies(spark, root)
    stored = bills.monthly_spend(landed.where(F.col("landedAt") <= F.lit(t0)), societies)
    write_table(stored, path, ["yearMonth"])
    backfill_months(spark, path, bills.monthly_spend(landed, societies), first, last)
    return spark.read.parquet(path).select(*stored.columns)


def crm_org_latest(spark: SparkSession, root: str) -> DataFrame:
    """The stored organisation table of all earlier fetch runs, with the latest
    run merged into it."""
    from billscope.jobs import merge_organisations
    from billscope.sinks.tables import fresh_folder

    responses, path = read_crm_responses(spark, root), fresh_folder(spark, "organisations")
    latest = F.col("run_at").eqNullSafe(F.lit(responses.agg(F.max("run_at")).first()[0]))
    merge_organisations(spark, path, "earlier-runs", responses.where(~latest))
    return merge_organisations(spark, path, "latest-run", responses.where(latest))


def fiscal_year_spend(spark: SparkSession, root: str) -> DataFrame:
    return history.fiscal_year_spend(monthly_spend(spark, root))


def account_spend_summary(spark: SparkSession, root: str) -> DataFrame:
    return history.account_spend_summary(monthly_spend(spark, root))


def top_accounts_by_fiscal_year(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    return history.top_accounts_by_fiscal_year(fiscal_year_spend(spark, root), k)


def rolling_12m_spend(spark: SparkSession, root: str) -> DataFrame:
    return history.rolling_12m_spend(monthly_spend(spark, root))


def month_over_month_change(spark: SparkSession, root: str) -> DataFrame:
    return history.month_over_month_change(monthly_spend(spark, root))


def spend_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return history.spend_anomalies(monthly_spend(spark, root))


def zero_spend_runs(spark: SparkSession, root: str) -> DataFrame:
    return history.zero_spend_runs(monthly_spend(spark, root))


def alert_history(spark: SparkSession, root: str, first: str = "2023-04", last: str = "2026-06") -> DataFrame:
    return history.alert_history(monthly_spend(spark, root), first, last)


def monthly_active_accounts(spark: SparkSession, root: str) -> DataFrame:
    return portfolio.monthly_active_accounts(monthly_spend(spark, root))


def spend_cohorts(spark: SparkSession, root: str) -> DataFrame:
    return portfolio.spend_cohorts(monthly_spend(spark, root))


def spend_rollup(spark: SparkSession, root: str) -> DataFrame:
    return portfolio.spend_rollup(monthly_spend(spark, root), read_societies(spark, root))


def spend_by_plan(spark: SparkSession, root: str) -> DataFrame:
    return portfolio.spend_by_plan(fiscal_year_spend(spark, root), read_societies(spark, root))


def spend_pareto(spark: SparkSession, root: str, share: float = 0.8) -> DataFrame:
    return portfolio.spend_pareto(fiscal_year_spend(spark, root), share)


def exact_spend_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return portfolio.exact_spend_quantiles(monthly_spend(spark, root))


def approx_spend_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return portfolio.approx_spend_quantiles(monthly_spend(spark, root))


def daily_spend(spark: SparkSession, root: str) -> DataFrame:
    return quality.daily_spend(read_bills(spark, root))


def spend_by_currency(spark: SparkSession, root: str) -> DataFrame:
    return quality.spend_by_currency(read_bills(spark, root))


def bill_quality_counts(spark: SparkSession, root: str) -> DataFrame:
    return quality.bill_quality_counts(read_bills(spark, root), read_societies(spark, root))


def orphan_bills(spark: SparkSession, root: str) -> DataFrame:
    return quality.orphan_bills(read_bills(spark, root), read_societies(spark, root))


def duplicate_bill_audit(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_bill_audit(read_bills(spark, root))


def late_bill_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.late_bill_report(read_bills(spark, root))


def bill_revisions(spark: SparkSession, root: str) -> DataFrame:
    return quality.bill_revisions(read_bills(spark, root))


def spend_restatements(spark: SparkSession, root: str, cut: datetime = DEFAULT_RESTATEMENT_CUT) -> DataFrame:
    return quality.spend_restatements(read_bills(spark, root), read_societies(spark, root), cut)


def approx_active_accounts(spark: SparkSession, root: str) -> DataFrame:
    return quality.approx_active_accounts(read_bills(spark, root))


def crm_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return crm_links.crm_reconciliation(read_societies(spark, root), read_crm_responses(spark, root))


def crm_name_match(spark: SparkSession, root: str) -> DataFrame:
    return crm_links.crm_name_match(read_societies(spark, root), read_crm_responses(spark, root))


def manager_portfolio_spend(spark: SparkSession, root: str) -> DataFrame:
    return crm_links.manager_portfolio_spend(read_crm_responses(spark, root), fiscal_year_spend(spark, root))


def active_without_spend(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    return crm_links.active_without_spend(read_crm_responses(spark, root), read_societies(spark, root),
                                          monthly_spend(spark, root), as_of)


def contract_end_upcoming(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    return crm_links.contract_end_upcoming(read_crm_responses(spark, root), monthly_spend(spark, root), as_of)


def golive_to_first_bill(spark: SparkSession, root: str) -> DataFrame:
    return crm_links.golive_to_first_bill(read_crm_responses(spark, root), read_bills(spark, root))


def crm_status_history(spark: SparkSession, root: str) -> DataFrame:
    return crm_links.crm_status_history(read_crm_responses(spark, root))


def crm_fetch_audit(spark: SparkSession, root: str) -> DataFrame:
    return crm_links.crm_fetch_audit(read_crm_responses(spark, root))


def crm_churn_vs_spend(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    return crm_links.crm_churn_vs_spend(read_crm_responses(spark, root), read_societies(spark, root),
                                        monthly_spend(spark, root), as_of)


def entity_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return entities.entity_reconciliation(read_societies(spark, root), read_billings(spark, root))


def payment_method_mix(spark: SparkSession, root: str) -> DataFrame:
    return entities.payment_method_mix(billing_entities(spark, root), read_societies(spark, root))


def shared_corporate_codes(spark: SparkSession, root: str) -> DataFrame:
    return entities.shared_corporate_codes(read_societies(spark, root))


def negotiated_code_usage(spark: SparkSession, root: str) -> DataFrame:
    return entities.negotiated_code_usage(negotiated_rates(spark, root))


def entity_account_clusters(spark: SparkSession, root: str) -> DataFrame:
    from billscope.sinks.tables import work_root

    work_root(spark)
    return entities.entity_account_clusters(spark, read_societies(spark, root))


def account_settings_flat(spark: SparkSession, root: str) -> DataFrame:
    return entities.account_settings_flat(read_societies(spark, root))


def plan_price_check(spark: SparkSession, root: str) -> DataFrame:
    return entities.plan_price_check(account_base(spark, root))


def duplicate_account_names(spark: SparkSession, root: str) -> DataFrame:
    return entities.duplicate_account_names(read_societies(spark, root))


def unbilled_accounts(spark: SparkSession, root: str) -> DataFrame:
    return entities.unbilled_accounts(read_societies(spark, root), monthly_spend(spark, root), read_bills(spark, root))


def ingest_societies(spark: SparkSession, root: str) -> DataFrame:
    return ingest.ingest_societies(read_societies(spark, root))[0]


def ingest_billings(spark: SparkSession, root: str) -> DataFrame:
    return ingest.ingest_billings(read_billings(spark, root), read_societies(spark, root))


def entity_cluster_spend(spark: SparkSession, root: str) -> DataFrame:
    return entities.entity_cluster_spend(entity_account_clusters(spark, root), monthly_spend(spark, root))


def spend_bridge(spark: SparkSession, root: str) -> DataFrame:
    return portfolio.spend_bridge(fiscal_year_spend(spark, root))


def collection_run(spark: SparkSession, root: str, month: str = "2026-05") -> DataFrame:
    return accounts.collection_run(monthly_spend(spark, root), billing_entities(spark, root), month)


def churn_observations(spark: SparkSession, root: str) -> DataFrame:
    return hindsight.churn_observations(read_bills(spark, root), read_societies(spark, root), read_crm_responses(spark, root))


def churn_score_accuracy(spark: SparkSession, root: str) -> DataFrame:
    return hindsight.churn_score_accuracy(hindsight.churn_scores(churn_observations(spark, root)))


def spend_completeness(spark: SparkSession, root: str) -> DataFrame:
    return hindsight.spend_completeness(read_bills(spark, root), read_societies(spark, root))


def account_master(spark: SparkSession, root: str) -> DataFrame:
    return master.account_master(read_societies(spark, root), crm_links.linked_orgs(read_crm_responses(spark, root)), read_bills(spark, root))


def crm_org_merge(spark: SparkSession, root: str) -> DataFrame:
    """Every fetch run merged into an organisation table that starts empty."""
    from billscope.jobs import merge_runs
    from billscope.sinks.tables import fresh_folder

    return merge_runs(spark, fresh_folder(spark, "organisations"), read_crm_responses(spark, root))


def unsummarised_bills(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    return quality.unsummarised_bills(read_bills(spark, root), read_societies(spark, root), inactivity_alerts(spark, root, as_of))
