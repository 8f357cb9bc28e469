"""Jobs that write tables: staging, publishing, incremental merge, backfill
and the restartable nightly run."""

import json
import os
from collections import Counter
from datetime import date, datetime, timezone

import duckdb
from pyspark.sql import functions as F

from billscope import queries
from billscope.plans import bills
from billscope.plans.incremental import IncrementalSpend, backfill_months
from billscope.plans.nightly import NightlyRun
from billscope.plans.publish import publish_workbooks
from billscope.sinks.tables import write_csv_table, write_table
from billscope.sources import read_bills, read_csv_table, read_societies

from tests.compare import norm, spark_rows
from tests.conftest import data_dir

ODD = data_dir("odd")


def test_csv_round_trip_keeps_text_exact(spark, scratch):
    # Made-up text exercising nulls, '', spaces, quotes, commas, line breaks
    # and decomposed accents.
    rows = [(None, ""), ("", None), ("  a  ", 'x,"y"\nz'), ("été", "\r\n"), ('"', ",")]
    df = spark.createDataFrame(rows, "a string, b string")
    write_csv_table(df, f"{scratch}/t")
    back = read_csv_table(spark, f"{scratch}/t", df.schema)
    assert Counter(map(tuple, back.collect())) == Counter(rows)


def test_csv_round_trip_query(spark):
    assert spark_rows(queries.csv_round_trip(spark, ODD)) == spark_rows(queries.billing_entities(spark, ODD))


def test_incremental_equals_full(spark, scratch):
    landed, societies = read_bills(spark, ODD), read_societies(spark, ODD)
    t0 = datetime(2025, 6, 1, tzinfo=timezone.utc)
    t1 = datetime(2026, 4, 1, tzinfo=timezone.utc)
    state = IncrementalSpend(spark, f"{scratch}/state")
    assert state.apply("a", landed.where(F.col("landedAt") <= t0), t0)
    middle = landed.where((F.col("landedAt") > t0) & (F.col("landedAt") <= t1))
    assert state.apply("b", middle, t1)
    assert not state.apply("b", middle, t1)  # a committed batch is a no-op
    expect = bills.monthly_spend(landed.where(F.col("landedAt") <= t1), societies)
    assert spark_rows(state.monthly_spend(societies)) == spark_rows(expect)
    # Replaying every copy again as a new batch changes nothing.
    state.apply("c", landed.where(F.col("landedAt") <= t1), t1)
    assert spark_rows(state.monthly_spend(societies)) == spark_rows(expect)


def test_backfill_replaces_only_its_months(spark, scratch):
    landed, societies = read_bills(spark, ODD), read_societies(spark, ODD)
    t0 = datetime(2024, 1, 1, tzinfo=timezone.utc)
    old = bills.monthly_spend(landed.where(F.col("landedAt") <= t0), societies)
    write_table(old, f"{scratch}/ms", ["yearMonth"])
    new = bills.monthly_spend(landed, societies)
    backfill_months(spark, f"{scratch}/ms", new, "2023-06", "2024-03")
    got = spark.read.parquet(f"{scratch}/ms").select(*old.columns)
    in_range = F.col("yearMonth").between("2023-06", "2024-03")
    expect = old.where(~in_range).unionByName(new.where(in_range))
    assert spark_rows(got) == spark_rows(expect)


def test_backfill_empties_months_without_rows(spark, scratch):
    old = spark.createDataFrame([(m, i) for i, m in enumerate(("2024-01", "2024-02", "2024-03", "2024-05"))],
                                "yearMonth string, n int")
    write_table(old, f"{scratch}/t", ["yearMonth"])
    kept = os.listdir(f"{scratch}/t/yearMonth=2024-05")
    new = spark.createDataFrame([("2024-02", 7), ("2024-04", 8), ("2024-05", 9)], "yearMonth string, n int")
    backfill_months(spark, f"{scratch}/t", new, "2024-01", "2024-04")
    got = {r.yearMonth: r.n for r in spark.read.parquet(f"{scratch}/t").collect()}
    assert got == {"2024-02": 7, "2024-04": 8, "2024-05": 3}
    assert os.listdir(f"{scratch}/t/yearMonth=2024-05") == kept


def test_publish_overwrites_whole_tables(spark, scratch):
    ms = queries.monthly_spend(spark, ODD)
    alerts = queries.inactivity_alerts(spark, ODD)
    args = (queries.merged_report(spark, ODD), queries.negotiated_rates(spark, ODD), alerts,
            queries.billing_entities(spark, ODD), queries.inactive_entities(spark, ODD))
    first = {r["name"]: r for r in publish_workbooks(spark, f"{scratch}/out", *args).collect()}
    assert first["warning"]["cells"] == (first["warning"]["rows"] + 1) * first["warning"]["columns"]
    shorter = (args[0], args[1], alerts.limit(3), args[3], args[4])
    publish_workbooks(spark, f"{scratch}/out", *shorter)
    back = spark.read.option("header", True).csv(f"{scratch}/out/main/warning")
    assert back.count() == 3 and ms.count() > 0
    assert os.path.isdir(f"{scratch}/out/entities/Entities_Active")


def test_empty_report_still_has_header(spark, scratch):
    empty = queries.inactivity_alerts(spark, ODD).limit(0)
    args = (queries.merged_report(spark, ODD).limit(0), queries.negotiated_rates(spark, ODD).limit(0), empty,
            queries.billing_entities(spark, ODD).limit(0), queries.inactive_entities(spark, ODD).limit(0))
    rows = {r["name"]: r for r in publish_workbooks(spark, f"{scratch}/e", *args).collect()}
    assert rows["warning"]["rows"] == 0 and rows["warning"]["cells"] == 5


def test_nightly_run_restarts_to_the_same_outputs(spark, scratch):
    as_of = date(2026, 6, 15)
    straight = {r["step"]: (r["status"], r["rows"]) for r in NightlyRun(spark, ODD, f"{scratch}/a", as_of).run().collect()}
    assert all(s == "ok" for s, _ in straight.values()) and len(straight) == 10
    stopped = NightlyRun(spark, ODD, f"{scratch}/b", as_of).run(stop_after="account_base").collect()
    assert [r["step"] for r in stopped][-1] == "account_base"
    resumed = {r["step"]: (r["status"], r["rows"]) for r in NightlyRun(spark, ODD, f"{scratch}/b", as_of).run().collect()}
    assert resumed == straight
    for step in ("merged_report", "inactivity_alerts"):
        a = spark.read.parquet(f"{scratch}/a/2026-06-15/{step}")
        b = spark.read.parquet(f"{scratch}/b/2026-06-15/{step}")
        assert spark_rows(a) == spark_rows(b)


def test_nightly_run_reports_failure(spark, scratch):
    run = NightlyRun(spark, f"{scratch}/missing", f"{scratch}/out", date(2026, 6, 15))
    got = [(r["step"], r["status"]) for r in run.run().collect()]
    assert got[0] == ("monthly_spend", "failed") and all(s == "not_run" for _, s in got[1:])
    notice = run.notice().first()
    assert (notice.status, notice.failed_step) == ("❌ Failed", "monthly_spend")
    assert "PATH_NOT_FOUND" in notice.error and "nightly.py" in notice.error


def test_approx_active_accounts_close_to_exact(spark):
    con = duckdb.connect()
    exact = dict(con.sql(f"""
        SELECT strftime(timezone('UTC', createdAt), '%Y-%m'), count(DISTINCT lower(societyId))
        FROM read_parquet('{ODD}/bills.parquet')
        WHERE createdAt IS NOT NULL AND regexp_full_match(societyId, '[0-9a-fA-F]{{24}}') GROUP BY 1""").fetchall())
    got = {r[0]: r[1] for r in queries.approx_active_accounts(spark, ODD).collect()}
    assert got.keys() == exact.keys()
    for k, v in exact.items():
        assert (got[k] == v) if v <= 100 else abs(got[k] - v) <= 0.05 * v


def test_approx_quantiles_rank_error(spark):
    ms = queries.monthly_spend(spark, ODD)
    values = {}
    for r in ms.select("yearMonth", F.col("totalAmount").cast("double")).collect():
        values.setdefault(r[0], []).append(r[1])
    import math
    for r in queries.approx_spend_quantiles(spark, ODD).collect():
        vals = sorted(values[r["yearMonth"]])
        n = len(vals)
        assert r["accounts"] == n
        for p, got in ((0.5, r["median"]), (0.9, r["p90"])):
            target, tol = math.ceil(p * n), math.ceil(0.01 * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= tol


def test_crm_org_latest_against_python(spark):
    import pyarrow.parquet as pq
    table = pq.read_table(f"{ODD}/crm_responses.parquet").to_pylist()
    copies, runs = [], []
    for r in table:
        try:
            body = json.loads(r["body"])
        except (TypeError, ValueError):
            continue
        if r["status_code"] != 200 or body.get("success") is not True:
            continue
        runs.append(r["run_at"])
        for org in body.get("data") or []:
            copies.append((org, r["run_at"], r["fetched_at"]))
    latest_run = max(runs)
    expect = {}
    for org, run_at, fetched_at in copies:
        key = (org.get("update_time") is not None, org.get("update_time") or "", run_at, fetched_at)
        cur = expect.get(org["id"])
        first = min(run_at, cur["first"]) if cur else run_at
        last = max(run_at, cur["last"]) if cur else run_at
        if cur is None or key > cur["key"]:
            cur = {"key": key, "org": org}
        cur.update(first=first, last=last)
        expect[org["id"]] = cur
    got = {r["org_id"]: r for r in queries.crm_org_latest(spark, ODD).collect()}
    assert got.keys() == expect.keys()
    for oid, e in expect.items():
        g, o = got[oid], e["org"]
        assert g["name"] == o.get("name") and g["cf_society"] == o.get("cf_society")
        assert g["update_time"] == o.get("update_time")
        assert g["manager_name"] == (o.get("cf_manager") or {}).get("name")
        assert norm(g["first_seen"]) == norm(e["first"]) and norm(g["last_seen"]) == norm(e["last"])
        assert g["in_latest_run"] == (e["last"] == latest_run)


def test_nightly_run_from_landed_bills(spark, scratch):
    from billscope import jobs
    jobs.land_bills(spark, ODD, f"{scratch}/landed")
    as_of = date(2026, 6, 15)
    a = {r["step"]: r["rows"] for r in NightlyRun(spark, ODD, f"{scratch}/a", as_of).run().collect()}
    b = {r["step"]: r["rows"] for r in NightlyRun(spark, ODD, f"{scratch}/b", as_of,
                                                   current_bills=f"{scratch}/landed/bills").run().collect()}
    assert a == b
