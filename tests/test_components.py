"""Connected components, and the value rules at their edges."""

from datetime import datetime, timezone
from decimal import Decimal

from pyspark.sql import functions as F
from pyspark.sql.types import StringType, TimestampType

from billscope.functions import as_sheet_text, coerce_number, object_id_key
from billscope.operators.components import connected_components
from billscope.plans.portfolio import spend_pareto


def test_long_chains_and_stars_are_one_component(spark):
    chain = [(i, i + 1) for i in range(300)]
    star = [(1000, i) for i in range(1001, 1050)]
    found = {r.node: r.component for r in connected_components(
        spark.createDataFrame([*chain, *star, (7000, 7000), (None, 1)], "a long, b long"), "a", "b").collect()}
    assert found == {**{i: 0 for i in range(301)}, **{i: 1000 for i in range(1000, 1050)}, 7000: 7000}


def test_ids_and_numbers_end_where_the_text_ends(spark):
    row = spark.createDataFrame([("a" * 24 + "\n", "12\n")], "id string, number string").select(
        object_id_key("id").alias("id"), coerce_number(F.col("number"), StringType()).alias("number")).first()
    assert row.id is None and row.number is None


def test_utc_text_in_an_hour_the_session_zone_skips(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Paris")
    try:
        df = spark.createDataFrame([(datetime(2025, 3, 30, 2, 30, tzinfo=timezone.utc),)], "at timestamp")
        assert df.select(as_sheet_text(F.col("at"), TimestampType())).first()[0] == "2025-03-30 02:30:00+00:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_share_of_spend_is_exact(spark):
    rows = [("2025", "a", Decimal("0.04")), ("2025", "b", Decimal("0.01"))]
    df = spark.createDataFrame(rows, "fiscal_year string, societyId string, total decimal(18,2)")
    assert spend_pareto(df).first()["accounts_needed"] == 1
