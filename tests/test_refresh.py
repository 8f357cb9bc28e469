"""Reports refreshed from newly landed data, and workbooks per manager."""

from collections import Counter
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from billscope import queries
from billscope.plans import publish, refresh
from billscope.plans.refresh import ReportRefresh, row_changes
from billscope.sources import read_table
from billscope.sources.csv import CSV_OPTIONS
from tests.compare import spark_rows
from tests.conftest import data_dir

ODD = data_dir("odd")
T0, T1 = datetime(2026, 6, 1, tzinfo=timezone.utc), datetime(2026, 6, 15, tzinfo=timezone.utc)
TABLES = ("conso_updated", "tarif_nego", "warning", "entities", "entities_unactive")


def published_at(spark, scratch, at) -> dict[str, Counter]:
    """The tables published from scratch from what was landed up to ``at``."""
    root = f"{scratch}/landed-{at:%m%d}"
    for name, time in (("bills", "landedAt"), ("crm_responses", "fetched_at"), ("societies", None), ("billings", None)):
        df = read_table(spark, ODD, name)
        (df.where(F.col(time) <= F.lit(at)) if time else df).write.parquet(f"{root}/{name}.parquet")
    publish.publish_workbooks(
        spark, f"{root}/out", queries.merged_report(spark, root), queries.negotiated_rates(spark, root),
        queries.inactivity_alerts(spark, root, at.date()), queries.billing_entities(spark, root), queries.inactive_entities(spark, root))
    return {t: spark_rows(spark.read.options(**CSV_OPTIONS).csv(f"{root}/out/main/{t}").na.fill(""))[1] for t in TABLES}


def test_refreshed_tables_equal_those_published_from_scratch(spark, scratch, monkeypatch):
    reports = ReportRefresh(spark, f"{scratch}/reports")
    first = {r.name: r for r in reports.refresh(ODD, T0).collect()}
    before, after = published_at(spark, scratch, T0), published_at(spark, scratch, T1)
    assert {t: spark_rows(reports.table(t).na.fill(""))[1] for t in TABLES} == before
    assert all(r.rows_before == r.removed == 0 and r.added == r.rows_after for r in first.values())

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:  # after the spend state and a table were written
        patched.setattr(refresh, "row_changes", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            reports.refresh(ODD, T1)
    assert spark_rows(reports.table("warning").na.fill(""))[1] == before["warning"]

    report = reports.refresh(ODD, T1).collect()
    folder = reports.last().folder
    assert {t: spark_rows(reports.table(t).na.fill(""))[1] for t in TABLES} == after
    assert {r.name: tuple(r[1:]) for r in report} == {
        t: (before[t].total(), after[t].total(), (before[t] - after[t]).total(), (after[t] - before[t]).total()) for t in TABLES}
    assert any(r.removed or r.added for r in report)
    assert reports.refresh(ODD, T1).collect() == report and reports.last().folder == folder
    with pytest.raises(ValueError, match="ahead"):
        reports.refresh(ODD, T0)


def test_row_changes_count_copies(spark):
    before = spark.createDataFrame([("a", None)] * 3 + [("b", "1")], "x string, y string")
    after = spark.createDataFrame([("a", None), ("b", "1"), ("c", "")], "x string, y string")
    assert {tuple(r) for r in row_changes(before, after).collect()} == {("a", None, -2), ("c", "", 1)}


def test_row_changes_shuffle_an_account_together(spark):
    before = spark.createDataFrame([("a", str(i)) for i in range(20)] + [(None, "1")] * 2, "x string, y string")
    after = spark.createDataFrame([("a", str(i)) for i in range(1, 21)] + [(None, "1")], "x string, y string")
    changes = row_changes(before, after, "x")
    plan = changes._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == plan.count("Exchange hashpartitioning(x#") == 1 and "y#" not in plan.split("hashpartitioning(")[1].split(")")[0]
    assert {tuple(r) for r in changes.collect()} == {("a", "0", -1), ("a", "20", 1), (None, "1", -1)}


def test_managers_get_the_rows_of_their_accounts(spark, scratch):
    ids = [f"{i:024x}" for i in (10, 11, 12)]
    societies = spark.createDataFrame([(i,) for i in ids], "_id string")
    portfolio = spark.createDataFrame(
        [(ids[0].upper(), "Zoë/É"), (ids[0], "Zoë/É"), (ids[0], "zoë/é"), (ids[1], ""), (None, "Nobody"), (ids[2] + " ", "Nobody")],
        "societyId string, account string")
    managers = publish.account_managers(societies, portfolio)
    alerts = spark.createDataFrame([("x", ids[0]), ("x", ids[0]), ("line\nbreak", ids[1])], "note string, societyId string")
    rates = spark.createDataFrame([("r", ids[2])], "rate string, societyId string")
    tables = {"warning": alerts, "rates": rates}
    got = {tuple(r) for r in publish.publish_manager_workbooks(spark, scratch, tables, managers).collect()}
    assert got == {("Zoë/É", "warning", 2, 1), ("zoë/é", "warning", 2, 1), (None, "warning", 1, 1),
                   ("Zoë/É", "rates", 0, 0), ("zoë/é", "rates", 0, 0), (None, "rates", 1, 1)}
    folders = {r.manager: r.workbook for r in spark.read.parquet(f"{scratch}/managers").collect()}
    assert len(set(folders.values())) == 3

    def workbook(name, manager):
        return spark.read.options(**CSV_OPTIONS).csv(f"{scratch}/{name}/workbook={folders[manager]}")

    assert [tuple(r) for r in workbook("warning", None).collect()] == [("line\nbreak", ids[1])]
    assert workbook("rates", "zoë/é").columns == ["rate", "societyId"] and workbook("rates", "zoë/é").count() == 0
    publish.publish_manager_workbooks(spark, scratch, {"warning": alerts.limit(0)}, managers)
    assert workbook("warning", "Zoë/É").count() == 0


def test_every_published_account_row_is_in_a_workbook(spark):
    rows = queries.manager_workbooks(spark, ODD).collect()
    published = {r["name"]: r["rows"] for r in queries.publish_workbooks(spark, ODD).where("workbook = 'main'").collect()}
    assert {r["name"] for r in rows} == set(publish.ACCOUNT_TABLES)
    for name in publish.ACCOUNT_TABLES:
        assert sum(r["rows"] for r in rows if r["name"] == name) >= published[name]
