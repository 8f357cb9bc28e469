"""Hand-built rows pinning the reports' rules, odd cases included."""

from datetime import date, datetime, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from billscope.functions import (
    fiscal_month_label, map_status_code, object_id_key, payment_method, percent_change, plus_simple,
)
from billscope.functions.output import as_sheet_text, coerce_number
from billscope.plans.consumption import alert_window, consumption_report, inactivity_alerts
from billscope.plans.history import zero_spend_runs

D = Decimal


def spend_rows(spark, rows):
    """Monthly spend rows (societyId, yearMonth, totalAmount) with name 'n'."""
    return spark.createDataFrame(
        [(D(a) if a is not None else None, "n", s, ym, int(ym[:4]), int(ym[5:])) for s, ym, a in rows],
        "totalAmount decimal(18,2), societyName string, societyId string, yearMonth string, year int, month int")


def test_object_id_key(spark):
    vals = ["5C877C180100003C5A000000", "5c877c180100003c5a000000", " 5c877c180100003c5a000000",
            "undefined", "", None, "5c877c180100003c5a00000"]
    got = [r[0] for r in spark.createDataFrame([(v,) for v in vals], "v string")
           .select(object_id_key("v")).collect()]
    assert got == ["5c877c180100003c5a000000", "5c877c180100003c5a000000", None, None, None, None, None]


def test_plus_simple_is_plain_and_case_sensitive(spark):
    df = spark.createDataFrame([("+Simple A +Simple",), ("+simple",), (None,)], "n string")
    assert [r[0] for r in df.select(plus_simple("n")).collect()] == ["Plus Simple A Plus Simple", "+simple", None]


def test_payment_method_counts_empty_as_present(spark):
    df = spark.createDataFrame([("", None), (None, ""), (None, None), ("x", "m")], "a string, m string")
    got = [r[0] for r in df.select(payment_method("a", "m")).collect()]
    assert got == ["carte logée", "mandat", "virement", "carte logée"]


def test_status_codes_pass_unknown_through(spark):
    df = spark.createDataFrame([("763",), ("748",), ("750",), ("999",), (None,)], "c string")
    assert [r[0] for r in df.select(map_status_code("c")).collect()] == ["ACTIF", "INACTIF", "TEST", "999", None]


def test_percent_change_rules(spark):
    df = spark.createDataFrame([(D(0), D(0)), (D(5), D(0)), (D(0), D(5)), (D("-5"), D(0)),
                                (D("1.015"), D(1)), (D(3), D(-2))], "c decimal(18,3), p decimal(18,3)")
    got = [r[0] for r in df.select(percent_change("c", "p")).collect()]
    assert got[:4] == [0.0, float("inf"), -100.0, float("inf")]
    assert got[4] == 1.5 and got[5] == 250.0


def test_fiscal_labels(spark):
    df = spark.range(1, 13).select(F.col("id").cast("int").alias("m"))
    got = [r[0] for r in df.select(fiscal_month_label("m")).collect()]
    assert got[9] == "01-octobre" and got[0] == "04-janvier" and got[8] == "12-septembre"


def test_alert_window_has_seven_months_on_the_first():
    assert alert_window(date(2026, 6, 15)) == ["2026-01", "2026-02", "2026-03", "2026-04", "2026-05", "2026-06"]
    assert alert_window(date(2026, 6, 1))[0] == "2025-12" and len(alert_window(date(2026, 6, 1))) == 7
    assert alert_window(date(2026, 8, 31))[0] == "2026-03"


def test_zero_flags_follow_rows_not_calendar(spark):
    # Rows +100, -100, 0 sum to zero: all three get 3.  The placeholders of
    # the ten never-billed fiscal months come last and are flagged too.
    ms = spend_rows(spark, [("a", "2024-01", "100"), ("a", "2024-03", "-100"), ("a", "2024-05", "0")])
    rep = consumption_report(ms).collect()
    assert len(rep) == 12
    assert {r["yearMonth"]: r["warning"] for r in rep if r["yearMonth"]} == {
        "2024-01": 3, "2024-03": 3, "2024-05": 3}
    assert all(r["warning"] == 3 for r in rep if r["yearMonth"] is None)


def test_pair_flag_only_where_no_triple(spark):
    # Two zero months in a row, then spend every other month of the year.
    rows = [("b", "2024-10", "0"), ("b", "2024-11", "0")] + [
        ("b", f"{y}-{m:02d}", "10") for y, m in [(2024, 12), (2025, 1), (2025, 2), (2025, 3), (2025, 4),
                                                (2025, 5), (2025, 6), (2025, 7), (2025, 8), (2025, 9)]]
    ms = spend_rows(spark, rows)
    got = {r["yearMonth"]: r["warning"] for r in consumption_report(ms, with_pair_flag=True).collect()}
    assert got["2024-10"] == 2 and got["2024-11"] == 2 and got["2024-12"] is None
    plain = {r["yearMonth"]: r["warning"] for r in consumption_report(ms).collect()}
    assert plain["2024-10"] is None


def test_month_billed_in_two_years_gives_two_rows(spark):
    ms = spend_rows(spark, [("c", "2023-01", "5"), ("c", "2024-01", "7")])
    rep = consumption_report(ms).collect()
    jan = [r for r in rep if r["mois"] == "04-janvier"]
    assert sorted(r["yearMonth"] for r in jan) == ["2023-01", "2024-01"] and len(rep) == 13
    assert {r["yearMonth"]: (r["fy_2022_2023"], r["fy_2023_2024"], r["range"]) for r in jan} == {
        "2023-01": (D("5.00"), None, "2022-2023"), "2024-01": (None, D("7.00"), "2023-2024")}


def test_inactivity_streak(spark):
    ms = spend_rows(spark, [("d", "2026-02", "10"), ("d", "2026-04", "0"),   # streak 4 (Mar..Jun)
                            ("e", "2026-06", "-3"),                          # negative ends the run
                            ("f", "2021-01", "9"),                           # nothing in the window: 6
                            ("g", "2026-05", "1"), ("g", "2026-07", "0")])   # streak 1, no alert
    got = {r["societyId"]: r["warning_month"] for r in inactivity_alerts(ms, date(2026, 6, 15)).collect()}
    assert got == {"d": 4, "f": 6}


def test_zero_spend_runs(spark):
    ms = spend_rows(spark, [("h", "2024-01", "5"), ("h", "2024-02", "0"), ("h", "2024-04", "-1"),
                            ("h", "2024-05", "0"), ("h", "2024-07", "0")])
    got = sorted((r["run_start"], r["run_end"], r["months"]) for r in zero_spend_runs(ms).collect())
    assert got == [("2024-02", "2024-03", 2), ("2024-05", "2024-07", 3)]


def test_sheet_text_and_numbers(spark):
    df = spark.createDataFrame(
        [("nan", True, datetime(2024, 1, 2, 3, 4, 5, tzinfo=timezone.utc), D("1234567.50"), 7, ["A", "B"], " 75.5 ")],
        "s string, b boolean, t timestamp, d decimal(18,2), i int, a array<string>, p string")
    row = df.select(*[as_sheet_text(F.col(f.name), f.dataType).alias(f.name) for f in df.schema.fields[:-1]],
                    coerce_number(F.col("p"), df.schema["p"].dataType).alias("p")).first()
    assert tuple(row) == ("", "True", "2024-01-02 03:04:05+00:00", "1234567.50", "7", "['A', 'B']", 75.5)


@pytest.mark.parametrize("text,value", [("49.90", 49.9), ("1e3", 1000.0), ("-2", -2.0), ("1 200,00", None),
                                        ("49,90", None), ("NaN", None), ("gratuit", None), ("", None), ("1d", None)])
def test_coerce_number(spark, text, value):
    df = spark.createDataFrame([(text,)], "p string")
    assert df.select(coerce_number(F.col("p"), df.schema["p"].dataType)).first()[0] == value


@pytest.mark.parametrize("as_of", [date(2026, 6, 15), date(2026, 6, 1), date(2025, 12, 31), date(2024, 3, 1)])
def test_dense_alert_form_equals_short_form(spark, as_of):
    from billscope import queries
    from billscope.plans.consumption import inactivity_alerts_dense
    from tests.compare import spark_rows
    from tests.conftest import data_dir
    ms = queries.monthly_spend(spark, data_dir("odd"))
    assert spark_rows(inactivity_alerts_dense(ms, as_of)) == spark_rows(inactivity_alerts(ms, as_of))


def test_fill_missing_months_is_idempotent(spark):
    from billscope.operators.timeseries import fill_missing_months
    from tests.compare import spark_rows
    ms = spend_rows(spark, [("a", "2026-01", "5"), ("a", "2025-06", "0"), ("b", "2026-03", "-1")])
    window = ["2026-01", "2026-02", "2026-03"]
    once = fill_missing_months(ms, window)
    assert spark_rows(fill_missing_months(once, window)) == spark_rows(once)
    assert once.count() == 7 and once.where("yearMonth = '2025-06'").count() == 1


def test_month_names_and_fiscal_years(spark):
    from billscope.functions import fiscal_year_of, month_name_to_number
    df = spark.createDataFrame([("octobre", "2024-10"), ("septembre", "2025-09"), ("août", "2022-08"),
                                ("Octobre", None)], "n string, ym string")
    got = [tuple(r) for r in df.select(month_name_to_number("n"), fiscal_year_of("ym")).collect()]
    assert got == [(10, "2024-2025"), (9, "2024-2025"), (8, "2021-2022"), (None, None)]


def test_crm_text_fields(spark):
    import json
    from billscope import schemas
    from billscope.plans.crm import crm_portfolio
    # Made-up CRM page: missing, null and empty values, and an unknown code.
    body = json.dumps({"success": True, "data": [
        {"id": 1, "name": "A", "cf_status": "999", "cf_golive": "2024-05-06T07:08:09", "cf_signature": "",
         "cf_manager": {"id": 3, "name": None}},
        {"id": 2, "cf_status": "746", "cf_golive": None, "cf_manager": None, "cf_churn": "1"}]})
    t = datetime(2026, 6, 1, tzinfo=timezone.utc)
    resp = spark.createDataFrame([(1, t, t, 0, 200, body)], schemas.CRM_RESPONSES)
    got = {r["societyName"]: tuple(r) for r in crm_portfolio(resp).collect()}
    assert got["A"] == ("A", None, "999", "2024-05-06", "", None, None, None, None)
    assert got[None] == (None, None, "ACTIF", None, None, None, None, None, "1")
