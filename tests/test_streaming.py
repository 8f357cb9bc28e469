"""Streams over small landing folders: each ends equal to its batch answer after
a restart, and closed days leave out bills that come too late."""

import os
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from billscope import schemas
from billscope.operators.versions import latest_versions
from billscope.plans import bills, crm, incremental, quality
from billscope.plans.incremental import IncrementalSpend
from billscope.sinks import appended
from billscope.sources import read_bills, read_crm_responses, read_societies
from billscope.streaming.bills import run_bill_stream, run_daily_spend_stream
from billscope.streaming.crm import run_crm_stream

from tests.compare import spark_rows
from tests.conftest import data_dir

ODD = data_dir("odd")


def land(df, folder):
    df.coalesce(1).write.mode("append").parquet(folder)


def test_bill_stream_equals_batch_after_restart(spark, scratch):
    landed, t0 = read_bills(spark, ODD), datetime(2025, 6, 1, tzinfo=timezone.utc)
    early = F.coalesce(F.col("landedAt") <= t0, F.lit(True))
    for part in (landed.where(early), landed.where(~early)):
        land(part, f"{scratch}/landing")
        spend, late = run_bill_stream(spark, f"{scratch}/landing", f"{scratch}/state", f"{scratch}/progress")
    societies = read_societies(spark, ODD)
    assert spark_rows(spend.monthly_spend(societies)) == spark_rows(bills.monthly_spend(landed, societies))
    assert spark_rows(spend.current_versions()) == spark_rows(latest_versions(landed, "_id", "updatedAt"))
    delayed = landed.groupBy("_id", "updatedAt").agg(F.min("landedAt").alias("landedAt"), F.first("createdAt").alias("createdAt")) \
        .where(F.col("landedAt") > F.col("createdAt") + F.lit(timedelta(hours=72)))
    assert spark_rows(late.late().select("_id", "updatedAt")) == spark_rows(delayed.select("_id", "updatedAt"))


def test_crm_stream_equals_batch_after_restart(spark, scratch):
    responses, t0 = read_crm_responses(spark, ODD), datetime(2026, 4, 15, tzinfo=timezone.utc)
    for part in (responses.where(F.col("run_at") > t0), responses.where(F.col("run_at") <= t0)):
        land(part, f"{scratch}/landing")
        table = run_crm_stream(spark, f"{scratch}/landing", f"{scratch}/state", f"{scratch}/progress")
    assert spark_rows(table.organisations()) == spark_rows(crm.crm_org_latest(responses.where("run_at is not null")))


def test_daily_stream_drops_bills_of_closed_days(spark, scratch):
    # Made-up bills of one account: (id, day of January 2025, amount) per landing file.
    account = "5c877c180100003c5a000000"
    files = [[("a", 1, 10), ("b", 1, 20), ("a", 1, 10)], [("c", 10, 5)], [("d", 2, 99)], [("e", 20, 7)]]
    for rows in files:
        data = [{"_id": i, "societyId": account.upper(), "createdAt": datetime(2025, 1, day, 12),
                 "price": {"amount": Decimal(amount), "currency": "EUR"}} for i, day, amount in rows]
        land(spark.createDataFrame(data, schemas.BILLS), f"{scratch}/landing")
        run_daily_spend_stream(spark, f"{scratch}/landing", f"{scratch}/days", f"{scratch}/progress")
    got = {(r.societyId, r.day, r.bills, r.amount) for r in spark.read.parquet(f"{scratch}/days").collect()}
    assert got == {(account, date(2025, 1, 1), 2, Decimal(30)), (account, date(2025, 1, 10), 1, Decimal(5))}


def test_spend_state_takes_late_bills_and_compacts(spark, scratch):
    landed, societies = read_bills(spark, ODD), read_societies(spark, ODD)
    state = IncrementalSpend(spark, scratch)
    cuts = [F.pmod(F.hash("_id", "updatedAt"), F.lit(3)) == k for k in range(3)]  # revisions come in any order
    for k, cut in enumerate(cuts):
        state.apply(str(k), landed.where(cut))
    late = landed.limit(1).withColumns({"updatedAt": F.lit(datetime(2027, 1, 1)), "type": F.lit("resume")})
    before = {f for _, _, files in os.walk(scratch) for f in files if f.endswith(".parquet")}
    state.apply("late", late)
    new = {f for _, _, files in os.walk(scratch) for f in files if f.endswith(".parquet")} - before
    assert len(new) <= 3
    everything = landed.unionByName(late)
    expected = [spark_rows(t) for t in (bills.monthly_spend(everything, societies), quality.daily_spend(everything),
                                        latest_versions(everything, "_id", "updatedAt"))]

    def found():
        return [spark_rows(t) for t in (state.monthly_spend(societies), state.daily_spend(), state.current_versions())]

    assert found() == expected
    merged = state.compact()
    assert merged >= 2 and len(state.tables.replaced()) == merged and found() == expected
    assert not state.apply("late", late)


def test_spend_state_with_many_rows_per_bucket(spark, scratch, monkeypatch):
    monkeypatch.setattr(incremental, "PART_ROWS", 100)
    monkeypatch.setattr(incremental, "ID_GROUPS", 1)
    test_spend_state_takes_late_bills_and_compacts(spark, scratch)


def test_each_table_of_a_first_batch_is_shuffled_once(spark, scratch, monkeypatch):
    shuffles, write_table = [], appended.write_table

    def write(df, path, *args):
        shuffles.append(df._jdf.queryExecution().executedPlan().toString().count("Exchange "))
        return write_table(df, path, *args)

    monkeypatch.setattr(appended, "write_table", write)
    IncrementalSpend(spark, scratch).apply("a", read_bills(spark, ODD))
    assert shuffles == [1, 1, 1]


def test_a_stopped_batch_leaves_no_trace(spark, scratch):
    # The fault is made up for this test: the batch ends after its first table.
    landed, societies = read_bills(spark, ODD), read_societies(spark, ODD)
    state = IncrementalSpend(spark, scratch)
    early = landed.where("landedAt < '2025-06-01'")
    state.apply("a", early)
    add = state.tables._add

    def stopped(entry, fill, high_water, replaces):
        def once(write):
            def first_only(name, df):
                if name == "months":
                    raise RuntimeError("stopped")
                return write(name, df)
            fill(first_only)
        add(entry, once, high_water, replaces)

    state.tables._add = stopped
    with pytest.raises(RuntimeError):
        state.apply("b", landed)
    assert spark_rows(state.monthly_spend(societies)) == spark_rows(bills.monthly_spend(early, societies))
    state.tables._add = add
    assert state.apply("b", landed)
    assert spark_rows(state.monthly_spend(societies)) == spark_rows(bills.monthly_spend(landed, societies))
