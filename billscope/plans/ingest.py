"""Landing the account and billing-entity documents as typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import StringType

from billscope.functions import is_object_id, object_id_key
from billscope.functions.output import coerce_number

LOWER_HEX_ID = r"^[0-9a-f]{24}\z"


def ingest_societies(societies: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(landed accounts, quarantined documents).  Accounts whose ``_id`` is
    not 24 lower-case hex digits are set aside; settings are lifted to
    columns and embedded entities flattened, with no text altered."""
    good = F.coalesce(F.col("_id").rlike(LOWER_HEX_ID), F.lit(False))
    s = F.col("settings")
    subs = F.transform(s.getField("subscriptions"), lambda x: F.struct(
        x["name"].alias("name"), x["price"]["amount"].alias("amount")))
    ents = F.transform(F.col("billings"), lambda b: F.struct(
        b["_id"].alias("entity_id"), b["raison"].alias("raison"), b["address"]["label"].alias("address"),
        b["service"].alias("service"), b["mandatId"].alias("mandatId"), b["status"].alias("status")))
    landed = societies.where(good).select(
        "_id", F.col("id").alias("second_id"), "name", "status", "createdAt", "updatedAt", "sub_price",
        "fceCode", "salesName", "fullVoucher", "corporateCodes", subs.alias("subscriptions"),
        F.col("settings.flight.bluebizz").alias("bluebizz"),
        F.col("settings.flight.sabre.vendor").alias("sabre_vendors"),
        F.col("settings.hotel.SAB").alias("hotel_sab"),
        F.col("settings.config.ssoConnect").alias("sso_connect"),
        F.col("settings.amex.cardHolderName").alias("card_holder_name"),
        ents.alias("billings"),
        F.coalesce(F.col("status").isin(0, 1, 2), F.lit(False)).alias("status_known"),
        coerce_number(F.col("sub_price"), StringType()).alias("sub_price_value"),
        F.when(F.col("billings").isNull(), 0).otherwise(F.size("billings")).cast("int").alias("entity_count"))
    quarantine = societies.where(~good).select(
        "_id", F.when(F.col("_id").isNull(), "missing_id").otherwise("bad_id").alias("reason"), "name")
    return landed, quarantine


def ingest_billings(billings: DataFrame, societies: DataFrame) -> DataFrame:
    """Billing entity documents with a normalised account key and the state
    of that reference."""
    known = societies.select(F.col("_id").alias("account_id"), F.lit(True).alias("known"))
    rows = billings.withColumn("account_id", object_id_key("companyId")).join(known, "account_id", "left")
    state = (F.when(F.col("companyId").isNull(), "missing")
             .when(~F.coalesce(is_object_id("companyId"), F.lit(False)), "malformed")
             .when(F.col("known").isNull(), "orphan").otherwise("ok"))
    return rows.select(
        "_id", "companyId", "account_id", state.alias("ref_state"), "status",
        F.lower(F.trim("status")).alias("status_norm"), "raison", F.col("address.label").alias("address"),
        "service", "mandatId", "createdAt")


def ref_state_counts(landed_billings: DataFrame) -> DataFrame:
    """Number of entity documents per reference state."""
    return landed_billings.groupBy("ref_state").agg(F.count(F.lit(1)).alias("entities"))
