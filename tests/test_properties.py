"""Properties: results do not depend on the session time zone or on input
partitioning, empty inputs give empty tables with the full schema, and
totals reconcile."""

from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from billscope import queries, schemas
from billscope.plans import accounts, bills, consumption, history, merged
from billscope.sources import read_bills, read_societies

from tests.compare import spark_rows
from tests.conftest import data_dir

ODD = data_dir("odd")


@pytest.mark.parametrize("name", ["monthly_spend", "daily_spend", "crm_pages", "publishable_table",
                                  "late_bill_report", "golive_to_first_bill"])
def test_same_result_in_any_session_time_zone(spark, name):
    expect = spark_rows(getattr(queries, name)(spark, ODD))
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
    try:
        got = spark_rows(getattr(queries, name)(spark, ODD))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == expect


def test_same_result_whatever_the_partitioning(spark):
    b, s = read_bills(spark, ODD), read_societies(spark, ODD)
    base = consumption.consumption_report(bills.monthly_spend(b, s), with_pair_flag=True)
    shuffled = consumption.consumption_report(bills.monthly_spend(
        b.repartition(13, F.rand(5)), s.repartition(3)), with_pair_flag=True)
    assert spark_rows(base) == spark_rows(shuffled)


def test_empty_inputs_give_empty_tables(spark):
    b = spark.createDataFrame([], schemas.BILLS)
    s = spark.createDataFrame([], schemas.SOCIETIES)
    ms = bills.monthly_spend(b, s)
    full = bills.monthly_spend(read_bills(spark, ODD), read_societies(spark, ODD))
    cr = consumption.consumption_report(ms)
    assert ms.count() == 0 and ms.schema == full.schema
    assert cr.count() == 0 and cr.columns == consumption.consumption_report(full).columns
    assert consumption.inactivity_alerts(ms, date(2026, 6, 15)).count() == 0
    assert history.rolling_12m_spend(ms).count() == 0
    assert accounts.account_base(s).count() == 0


def test_spend_total_equals_qualifying_bills(spark):
    b, s = read_bills(spark, ODD), read_societies(spark, ODD)
    ms_total = bills.monthly_spend(b, s).agg(F.sum("totalAmount")).first()[0]
    known = s.select(F.col("_id").alias("key"))
    q = bills.qualifying_spend_bills(b).join(known, "key", "left_semi")
    assert ms_total == q.agg(F.coalesce(F.sum("amount"), F.lit(0))).first()[0]


def test_consumption_has_twelve_fiscal_months_per_account(spark):
    cr = queries.consumption_report(spark, ODD)
    per = cr.groupBy("societyId").agg(F.count_distinct("mois").alias("m"), F.count(F.lit(1)).alias("n")).collect()
    assert per and all(r["m"] == 12 and r["n"] >= 12 for r in per)


def test_preview_is_first_rows_of_merged_report(spark):
    full = queries.merged_report(spark, ODD)
    top = merged.merged_report_preview(full).collect()
    assert [r["position"] for r in top] == [1, 2, 3, 4, 5]
    lead = ["societyName_x", "mois", "societyId", "yearMonth"]
    keys = sorted(tuple((r[c] is None, r[c]) for c in lead) for r in full.select(*lead).collect())
    assert [tuple((r[c] is None, r[c]) for c in lead) for r in top] == keys[:5]


def test_publishable_table_drops_suffixed_names(spark):
    pub = queries.publishable_table(spark, ODD)
    assert not [c for c in pub.columns if c.endswith("_x") or c.endswith("_y")]
    types = dict(pub.dtypes)
    assert {c for c, t in types.items() if t == "double"} == {"sub_price", "fy_2022_2023", "fy_2023_2024", "fy_2024_2025"}
    assert Counter(types.values())["string"] == len(types) - 4


def test_of_equal_column_names_the_first_is_published(spark):
    df = spark.createDataFrame([(1, "a", 2, "b")], "x int, n string, x2 int, n2 string").toDF("x", "n", "x", "n")
    assert merged.publishable_table(df, numeric=()).collect() == [("1", "a")]


def test_item_rows_equal_item_lists(spark):
    from billscope.plans.accounts import account_item_rows
    from billscope.sources import read_societies, read_society_items
    rows = account_item_rows(read_societies(spark, ODD), read_society_items(spark, ODD)).groupBy("societyId", "id").agg(
        F.sort_array(F.collect_list("item_id")).alias("item_ids"), F.count("item_id").alias("item_count"))
    assert sorted(rows.collect()) == sorted(queries.account_items(spark, ODD).collect())
