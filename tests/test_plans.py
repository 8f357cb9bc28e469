"""Plan checks: reports stay on built-in expressions, windows are
partitioned, and scans read only the columns a report needs."""

import pytest

from billscope import queries

from tests.conftest import data_dir

BATCH = ["monthly_spend", "consumption_report", "consumption_report_pairs", "inactivity_alerts",
         "spend_variation", "account_base", "negotiated_rates", "billing_entities", "inactive_entities",
         "account_items", "crm_pages", "crm_portfolio", "merged_report", "publishable_table",
         "fiscal_year_spend", "rolling_12m_spend", "spend_anomalies", "zero_spend_runs", "alert_history",
         "monthly_active_accounts", "spend_cohorts", "daily_spend", "bill_quality_counts", "bill_revisions"]


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH)
def test_no_python_evaluation(spark, name):
    p = plan(getattr(queries, name)(spark, data_dir("sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in p


@pytest.mark.parametrize("name", ["consumption_report", "rolling_12m_spend", "zero_spend_runs"])
def test_windows_are_partitioned(spark, name):
    p = plan(getattr(queries, name)(spark, data_dir("sf0.001")))
    assert "SinglePartition" not in p


def test_spend_scan_prunes_columns(spark):
    p = plan(queries.monthly_spend(spark, data_dir("sf0.001")))
    assert "number" not in p.split("ReadSchema")[1].split("\n")[0]
    assert "landedAt" not in p


def test_top_k_uses_group_limit(spark):
    p = plan(queries.top_accounts_by_fiscal_year(spark, data_dir("sf0.001")))
    assert "WindowGroupLimit" in p


def test_crm_bodies_are_parsed_once(spark):
    p = queries.crm_pages(spark, data_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert p.count("from_json") == 1
