"""Extracts from the account documents: plan and settings, negotiated
rates, embedded billing entities, inactive entity documents and items."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, functions as F

from billscope.functions import object_id_key, payment_method, plus_simple
from billscope.functions.rules import MANDATE

ACTIVE_STATUS = 0
#: Accounts whose name contains this word (any ASCII case) are left out of
#: the negotiated-rates extract.
EXCLUDED_NAME = "newrest"
INACTIVE_ENTITY_STATUS = "unactive"


def account_base(societies: DataFrame, status: int = ACTIVE_STATUS) -> DataFrame:
    """Active accounts with plan, price and settings flags, newest first.

    ``pack_name`` and ``pack_price`` are each the first non-null value in the
    subscription list, chosen independently."""
    subs = F.col("settings.subscriptions")
    return societies.where(F.col("status") == status).select(
        F.col("_id").alias("societyId"), "id",
        plus_simple("name").alias("societyName"),
        "status", "sub_price", "fceCode", "createdAt", "salesName", "fullVoucher",
        F.get(F.array_compact(subs.getField("name")), 0).alias("pack_name"),
        F.get(F.array_compact(subs.getField("price").getField("amount")), 0).alias("pack_price"),
        F.col("settings.flight.bluebizz").alias("bluebizz"),
        F.col("settings.config.ssoConnect").alias("ssoConnect"),
    ).orderBy(F.col("createdAt").desc_nulls_last(), F.col("societyId"))


def negotiated_rates(societies: DataFrame, excluded: str = EXCLUDED_NAME,
                     status: int = ACTIVE_STATUS) -> DataFrame:
    """Hotel, airline and corporate codes of active accounts whose name does
    not contain ``excluded`` (ASCII case ignored); null names are kept."""
    pattern = "(?i)" + re.escape(excluded)
    name = F.col("name")
    return societies.where(
        (F.col("status") == status) & (name.isNull() | ~name.rlike(pattern))
    ).select(
        F.col("_id").alias("societyId"),
        plus_simple("name").alias("societyName"),
        F.col("settings.hotel.SAB").alias("hotel"),
        F.col("settings.flight.sabre.vendor").alias("flights"),
        "corporateCodes",
    )


def billing_entities(societies: DataFrame) -> DataFrame:
    """One row per billing entity embedded in an account (any status), with
    the payment method it implies."""
    ent = societies.select(
        "_id", "name", F.col("settings.amex.cardHolderName").alias("amex"),
        F.explode("billings").alias("b"))
    return ent.select(
        F.col("_id").alias("societyId"),
        plus_simple("name").alias("societyName"),
        F.col("b.raison").alias("raison"),
        F.col("b.address.label").alias("address"),
        F.col("b.service").alias("service"),
        F.col("b.mandatId").alias("mandatId"),
        F.col("b.status").alias("mandat_status"),
        "amex",
        payment_method("amex", "b.mandatId").alias("payment"),
    )


def inactive_entities(billings: DataFrame, societies: DataFrame,
                      status: str = INACTIVE_ENTITY_STATUS) -> DataFrame:
    """Billing entity documents with status ``unactive`` whose account id is a
    well-formed id of a known account, with that account's raw name."""
    ent = billings.where(F.col("status") == status).select(
        "_id", "raison", F.col("address.label").alias("address"), "status",
        object_id_key("companyId").alias("key"))
    acc = societies.select(F.col("_id").alias("key"), "name")
    return ent.join(acc, "key", "inner").select("_id", "name", "raison", "address", "status")


def account_item_rows(societies: DataFrame, items: DataFrame) -> DataFrame:
    """One row per account and catalogue item (``item_id``, null without items) whose
    ``society._id`` equals the account's second id; a null id matches items with no
    account reference.  However many items an account has, none of its rows grows."""
    acc = societies.select(F.col("_id").alias("societyId"), "id")
    own = items.select(F.col("society._id").alias("ref"), F.col("_id").alias("item_id"))
    return acc.join(own, acc["id"].eqNullSafe(own["ref"]), "left").select("societyId", "id", "item_id")


def account_items(societies: DataFrame, items: DataFrame) -> DataFrame:
    """Each account with the sorted ids of its catalogue items; for accounts with very
    many, :func:`account_item_rows` gives the same as rows.

    Items are grouped per referenced id before the join, so the join is one
    row per id on each side whatever the number of items."""
    per_ref = items.groupBy(F.col("society._id").alias("ref")).agg(
        F.sort_array(F.collect_list("_id")).alias("item_ids"))
    acc = societies.select(F.col("_id").alias("societyId"), "id")
    joined = acc.join(per_ref, acc["id"].eqNullSafe(per_ref["ref"]), "left")
    ids = F.coalesce(F.col("item_ids"), F.array().cast("array<string>"))
    return joined.select("societyId", "id", ids.alias("item_ids"),
                         F.size(ids).cast("bigint").alias("item_count"))


#: DuckDB statements of the account extracts, used by the tests.
ACCOUNT_BASE_SQL = """
SELECT _id AS societyId, id, replace(name, '+Simple', 'Plus Simple') AS societyName, status,
       sub_price, fceCode, createdAt, salesName, fullVoucher,
       list_filter(settings.subscriptions, lambda x: x.name IS NOT NULL)[1].name AS pack_name,
       list_filter(settings.subscriptions, lambda x: x.price.amount IS NOT NULL)[1].price.amount AS pack_price,
       settings.flight.bluebizz AS bluebizz,
       settings.config.ssoConnect AS ssoConnect
FROM societies WHERE status = 0
"""

NEGOTIATED_RATES_SQL = """
SELECT _id AS societyId, replace(name, '+Simple', 'Plus Simple') AS societyName,
       settings.hotel.SAB AS hotel, settings.flight.sabre.vendor AS flights, corporateCodes
FROM societies
WHERE status = 0 AND (name IS NULL OR NOT regexp_matches(name, 'newrest', 'i'))
"""

BILLING_ENTITIES_SQL = """
WITH e AS (
  SELECT _id, name, settings.amex.cardHolderName AS amex, unnest(billings) AS b
  FROM societies
)
SELECT _id AS societyId, replace(name, '+Simple', 'Plus Simple') AS societyName,
       b.raison AS raison, b.address.label AS address, b.service AS service,
       b.mandatId AS mandatId, b.status AS mandat_status, amex,
       CASE WHEN amex IS NOT NULL THEN 'carte logée'
            WHEN b.mandatId IS NOT NULL THEN 'mandat' ELSE 'virement' END AS payment
FROM e
"""

INACTIVE_ENTITIES_SQL = """
SELECT b._id, s.name, b.raison, b.address.label AS address, b.status
FROM billings b JOIN societies s
  ON regexp_full_match(b.companyId, '[0-9a-fA-F]{24}') AND s._id = lower(b.companyId)
WHERE b.status = 'unactive'
"""

ACCOUNT_ITEMS_SQL = """
SELECT s._id AS societyId, s.id,
       coalesce(list_sort(list(i._id) FILTER (WHERE i._id IS NOT NULL)), []::VARCHAR[]) AS item_ids,
       CAST(count(i._id) AS BIGINT) AS item_count
FROM societies s LEFT JOIN society_items i ON s.id IS NOT DISTINCT FROM i.society._id
GROUP BY s._id, s.id
"""


def collection_run(spend: DataFrame, entities: DataFrame, month: str) -> DataFrame:
    """What to collect from each account for a closed ``month`` (``YYYY-MM``).

    ``spend`` is monthly spend, ``entities`` the billing entities.  An account
    is marked ``to_review`` unless its entities agree on one payment method and,
    for direct debit, on one mandate.  Refunds have negative amounts.
    """
    means = entities.groupBy("societyId").agg(
        F.array_sort(F.collect_set("payment")).alias("payments"),
        F.array_sort(F.collect_set(F.when(F.col("mandatId") != "", F.col("mandatId")))).alias("mandate_ids"))
    none = F.array().cast("array<string>")
    payments, mandates = F.coalesce("payments", none), F.coalesce("mandate_ids", none)
    clear = (F.size(payments) == 1) & (~F.array_contains(payments, MANDATE) | (F.size(mandates) == 1))
    return spend.where((F.col("yearMonth") == month) & (F.col("totalAmount") != 0)).join(means, "societyId", "left").select(
        "societyId", "societyName", F.col("totalAmount").alias("amount"), payments.alias("payments"),
        mandates.alias("mandate_ids"), (~clear).alias("to_review"))
