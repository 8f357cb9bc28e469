"""Landing jobs write whole tables and give the same result when rerun."""

from billscope import jobs, queries

from tests.compare import spark_rows
from tests.conftest import data_dir

ODD = data_dir("odd")


def test_land_bills_is_idempotent(spark, scratch):
    first = jobs.land_bills(spark, ODD, scratch)
    again = jobs.land_bills(spark, ODD, scratch)
    assert first == again
    stored = spark.read.parquet(f"{scratch}/bills")
    assert stored.count() == first["bills"] == stored.select("_id").distinct().count()
    assert spark_rows(stored.select(*queries.ingest_bills(spark, ODD).columns)) == \
        spark_rows(queries.ingest_bills(spark, ODD))


def test_landing_jobs_write_their_tables(spark, scratch):
    assert jobs.write_monthly_spend(spark, ODD, scratch)["monthly_spend"] == queries.monthly_spend(spark, ODD).count()
    soc = jobs.land_societies(spark, ODD, scratch)
    assert soc["societies"] == queries.ingest_societies(spark, ODD).count()
    bil = jobs.land_billings(spark, ODD, scratch)
    states = {r["ref_state"]: r["entities"] for r in spark.read.parquet(f"{scratch}/billing_ref_states").collect()}
    assert sum(states.values()) == bil["billings"]
    crm = jobs.land_crm_pages(spark, ODD, scratch)
    audit = spark.read.parquet(f"{scratch}/crm_call_audit").collect()
    assert crm["crm_pages"] == queries.crm_pages(spark, ODD).count()
    assert sum(r["refused"] for r in audit) >= 1


def test_spend_from_landed_bills_equals_spend_from_copies(spark, scratch):
    from billscope.plans.bills import monthly_spend_from_current
    from billscope.sources import read_societies
    jobs.land_bills(spark, ODD, scratch)
    landed = spark.read.parquet(f"{scratch}/bills")
    got = monthly_spend_from_current(landed, read_societies(spark, ODD))
    assert spark_rows(got) == spark_rows(queries.monthly_spend(spark, ODD))
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(month" in plan
