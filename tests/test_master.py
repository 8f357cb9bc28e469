"""The account master, the health score, CRM merges and scores without hindsight,
on made-up accounts and on the landed tables."""

from datetime import date, datetime, timezone
from decimal import Decimal
from itertools import product

from pyspark.sql import functions as F

from billscope import jobs, queries
from billscope.plans.hindsight import churn_score_accuracy, churn_scores
from billscope.plans.master import health_score, spend_trend
from billscope.plans.merged import with_master_names
from billscope.sources import read_crm_responses

from tests.compare import spark_rows
from tests.conftest import data_dir

INPUTS = "inactive_months int, trend_pct double, company_status string, churn_probability double"


def test_health_falls_as_any_input_gets_worse(spark):
    # Each list runs from best to worst.
    months, trend = [0, 2, 7], [float("inf"), 12.5, 0.0, -100.0, -450.0]
    status, churn = ["ACTIF", "TEST", "INACTIF"], [0.0, 0.4, 1.0]
    rows = list(product(range(3), range(5), range(3), range(3)))
    data = [(months[a], trend[b], status[c], churn[d]) for a, b, c, d in rows] + [(None, None, None, None)]
    found = [r.s for r in spark.createDataFrame(data, INPUTS).coalesce(1).select(health_score().alias("s")).collect()]
    score = dict(zip(rows, found))
    assert all(0 <= s <= 100 for s in found) and found[-1] == 50
    for row, s in score.items():
        for k in range(4):
            worse = tuple(x + (i == k) for i, x in enumerate(row))
            assert score.get(worse, -1) < s


def test_trend_compares_calendar_months(spark):
    rows = [("a", "2026-05", 30), ("a", "2026-03", 3), ("a", "2026-02", 11), ("a", "2025-11", 999), ("a", "2026-06", 999),
            ("b", "2026-02", 5), ("c", "2026-04", 5), ("d", "2024-01", 5)]
    spend = spark.createDataFrame([(i, m, Decimal(x)) for i, m, x in rows], "societyId string, yearMonth string, totalAmount decimal(18,2)")
    found = {r.societyId: r.trend_pct for r in spend_trend(spend, date(2026, 6, 15)).collect()}
    assert found == {"a": 200.0, "b": -100.0, "c": float("inf"), "d": 0.0}


def test_published_names_can_come_from_the_master(spark):
    root = data_dir("sf0.001")
    report = queries.merged_report(spark, root)
    named = with_master_names(report, queries.account_master(spark, root))
    assert named.columns == report.columns and named.count() == report.count()
    assert report.where("societyName is null").count() > 0 and named.where("societyName is null and societyName_x is not null").count() == 0


def test_merging_runs_again_changes_nothing(spark, scratch):
    responses = read_crm_responses(spark, data_dir("odd"))
    first = spark_rows(jobs.merge_runs(spark, scratch, responses.where("run_at < '2026-05-01'")))
    jobs.merge_runs(spark, scratch, responses.where("run_at < '2026-05-01'"))
    again = jobs.merge_runs(spark, scratch, responses)
    assert spark_rows(again.where("run_at < '2026-05-01'")) == first
    assert spark_rows(again) == spark_rows(queries.crm_org_merge(spark, data_dir("odd")))
    assert again.where("added + changed + unchanged + absent <> stored").count() == 0


def test_churn_scores_learn_from_earlier_runs_only(spark):
    # Made-up organisations: those silent for long churn by the next run.
    runs = [datetime(2026, m, 1, tzinfo=timezone.utc) for m in (1, 2, 3)]
    rows = [(t, i, f"s{i}", "ACTIF", False, Decimal(0 if i % 5 == 0 else 100 + i), 0 if i % 5 == 0 else 12, "2024-12" if i % 5 == 0 else "2025-12",
             None if i == 7 else i % 5 == 0 and k > -1) for k, t in enumerate(runs) for i in range(100)]
    rows += [(runs[2], 900, "gone", "ACTIF", True, Decimal(0), 0, None, True)]
    schema = ("run_at timestamp, org_id long, societyId string, company_status string, churned boolean, spend_12m decimal(18,2), "
              "active_12m long, last_active string, churned_next boolean")
    table = spark.createDataFrame(rows, schema)
    scores = churn_scores(table)
    found = churn_score_accuracy(scores).orderBy("run_at").collect()
    assert [(r.observations, r.churned, r.auc) for r in found] == [(99, 20, 1.0)] * 2
    assert all(r.error < r.baseline_error / 2 for r in found)
    # What happened later changes no earlier score, and a past without churn is no obstacle.
    calm = table.withColumn("churned_next", F.when(F.col("run_at") == F.lit(runs[0]), False).otherwise(F.col("churned_next")))
    later = table.withColumn("churned_next", F.when(F.col("run_at") == F.lit(runs[2]), False).otherwise(F.col("churned_next")))
    second = F.col("run_at") == F.lit(runs[1])
    assert spark_rows(churn_scores(later).where(second)) == spark_rows(scores.where(second))
    assert churn_scores(calm).where(second & (F.col("score") < 0.01)).count() == 99
    assert churn_score_accuracy(churn_scores(table.limit(0))).count() == 0
