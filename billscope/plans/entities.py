"""Billing entities, codes and account groupings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from billscope.functions import object_id_key, plus_simple
from billscope.operators.components import connected_components
from billscope.functions.output import coerce_number
from billscope.functions.unicode import folded_name
from billscope.plans.bills import current_bills
from pyspark.sql.types import StringType


def _embedded(societies: DataFrame) -> DataFrame:
    """Embedded entities with the owning account's id and position."""
    return societies.select(F.col("_id").alias("account"), F.posexplode("billings").alias("pos", "b"))


def entity_reconciliation(societies: DataFrame, billings: DataFrame) -> DataFrame:
    """Billing entities embedded in accounts against the entity collection."""
    emb = _embedded(societies).groupBy(F.col("b._id").alias("entity_id")).agg(
        F.min_by(F.struct("account", F.col("b.raison").alias("raison")),
                 F.struct("account", "pos")).alias("e"))
    coll = billings.select(F.col("_id").alias("entity_id"), object_id_key("companyId").alias("c_account"),
                           F.col("raison").alias("c_raison"), F.lit(True).alias("in_coll"))
    j = emb.join(coll, "entity_id", "full_outer")
    both = F.col("e").isNotNull() & F.col("in_coll").isNotNull()
    where = F.when(both, "both").when(F.col("e").isNotNull(), "embedded_only").otherwise("collection_only")
    return j.select(
        "entity_id", where.alias("where"), F.col("e.account").alias("embedded_account"),
        F.col("c_account").alias("collection_account"),
        F.when(both, F.col("e.raison").eqNullSafe(F.col("c_raison"))).alias("same_raison"),
        F.when(both, F.col("e.account").eqNullSafe(F.col("c_account"))).alias("same_account"))


def payment_method_mix(entities: DataFrame, societies: DataFrame) -> DataFrame:
    """Billing entities and accounts per payment method and account status."""
    rows = entities.join(societies.select(F.col("_id").alias("societyId"), "status"), "societyId", "left")
    return rows.groupBy("status", "payment").agg(
        F.count(F.lit(1)).alias("entities"), F.count_distinct("societyId").alias("accounts"),
        F.count_if(F.col("mandatId").isNotNull() & (F.col("mandatId") != "")).alias("with_mandate"))


def shared_corporate_codes(societies: DataFrame) -> DataFrame:
    """Corporate codes carried by more than one account."""
    pairs = societies.select("_id", F.explode("corporateCodes").alias("code")) \
        .where(F.col("code").isNotNull()).distinct()
    return pairs.groupBy("code").agg(F.count(F.lit(1)).alias("accounts"),
                                     F.sort_array(F.collect_list("_id")).alias("account_ids")) \
        .where(F.col("accounts") >= 2)


def negotiated_code_usage(rates: DataFrame) -> DataFrame:
    """Active accounts carrying each negotiated hotel or airline code."""
    hotel = rates.select("societyId", F.lit("hotel").alias("kind"), F.explode("hotel").alias("code"))
    flight = rates.select("societyId", F.lit("flight").alias("kind"), F.explode("flights").alias("code"))
    return hotel.unionByName(flight).where(F.col("code").isNotNull()).groupBy("kind", "code").agg(
        F.count_distinct("societyId").alias("accounts"))


def account_settings_flat(societies: DataFrame) -> DataFrame:
    """One flat row per account summarising its nested settings and entities."""
    def size0(c):
        return F.when(c.isNull(), 0).otherwise(F.size(c)).cast("int")
    subs = F.col("settings.subscriptions")
    mandates = F.filter(F.col("billings"), lambda b: b["mandatId"].isNotNull() & (b["mandatId"] != ""))
    return societies.select(
        F.col("_id").alias("societyId"), size0(subs).alias("plans"),
        F.array_compact(subs.getField("name")).alias("plan_names"),
        size0(F.col("settings.hotel.SAB")).alias("hotel_codes"),
        size0(F.col("settings.flight.sabre.vendor")).alias("flight_vendors"),
        F.col("settings.amex.cardHolderName").isNotNull().alias("has_card"),
        F.col("settings.config.ssoConnect").alias("sso"),
        size0(F.col("billings")).alias("entities"), size0(mandates).alias("mandates"))


def plan_price_check(base: DataFrame) -> DataFrame:
    """Active accounts whose typed price disagrees with their plan's price."""
    value = coerce_number(F.col("sub_price"), StringType())
    rows = base.select("societyId", "sub_price", value.alias("sub_price_value"), "pack_price") \
        .where(F.col("pack_price").isNotNull())
    bad = F.col("sub_price_value").isNull() | (F.col("sub_price_value") != F.col("pack_price").cast("double"))
    return rows.where(bad).withColumn(
        "state", F.when(F.col("sub_price_value").isNull(), "unparsable").otherwise("mismatch"))


def duplicate_account_names(societies: DataFrame) -> DataFrame:
    """Groups of accounts whose names fold to the same text."""
    keyed = societies.select("_id", "status", folded_name("name").alias("name_key")) \
        .where(F.col("name_key").isNotNull())
    return keyed.groupBy("name_key").agg(
        F.count(F.lit(1)).alias("accounts"), F.sort_array(F.collect_list("_id")).alias("account_ids"),
        F.sort_array(F.collect_set("status")).alias("statuses")).where(F.col("accounts") >= 2)


def unbilled_accounts(societies: DataFrame, spend: DataFrame, bills: DataFrame) -> DataFrame:
    """Active accounts without any monthly spend, with their other bills."""
    active = societies.where(F.col("status") == 0).select(
        F.col("_id").alias("societyId"), plus_simple("name").alias("societyName"), "createdAt")
    unbilled = active.join(spend.select("societyId"), "societyId", "left_anti")
    others = current_bills(bills.select("_id", "societyId", "updatedAt")) \
        .select(object_id_key("societyId").alias("societyId")).where(F.col("societyId").isNotNull()) \
        .groupBy("societyId").agg(F.count(F.lit(1)).alias("other_bills"))
    return unbilled.join(others, "societyId", "left").select(
        "societyId", "societyName", "createdAt", F.coalesce("other_bills", F.lit(0).cast("long")).alias("other_bills"))


def entity_account_clusters(spark: SparkSession, societies: DataFrame) -> DataFrame:
    """Accounts that share a billing entity's legal name or mandate id,
    grouped into connected components.

    The graph is kept bipartite (account - shared key), so a key held by
    many accounts adds one edge per account, never one per pair.  A cluster
    is named after its least account id.
    """
    emb = societies.select("_id", F.explode("billings").alias("b"))
    raison = folded_name(F.col("b.raison"), collapse_spaces=False)
    keys = emb.select("_id", F.concat(F.lit("r:"), raison).alias("key")).unionByName(
        emb.select("_id", F.concat(F.lit("m:"), F.when(F.col("b.mandatId") != "", F.col("b.mandatId"))).alias("key")))
    edges = keys.where(F.col("key").isNotNull()).distinct()
    shared = edges.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= 2).select("key")
    # Keys sort after ids, so the least node of a component is an account.
    labels = connected_components(edges.join(shared, "key", "left_semi"), "_id", "key") \
        .where(~F.col("node").startswith("r:") & ~F.col("node").startswith("m:"))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "component").select(
        F.col("node").alias("societyId"), F.col("component").alias("cluster_id"), "cluster_size")


#: DuckDB statements of the entity and code reports, used by the tests.
ENTITY_SQL = {
    "payment_method_mix": """
WITH e AS (SELECT _id, status, settings.amex.cardHolderName AS amex, unnest(billings) AS b FROM societies)
SELECT status, CASE WHEN amex IS NOT NULL THEN 'carte logée' WHEN b.mandatId IS NOT NULL THEN 'mandat'
                    ELSE 'virement' END AS payment,
  count(*) AS entities, count(DISTINCT _id) AS accounts,
  count(*) FILTER (WHERE b.mandatId IS NOT NULL AND b.mandatId <> '') AS with_mandate
FROM e GROUP BY ALL""",
    "shared_corporate_codes": """
WITH p AS (SELECT DISTINCT unnest(corporateCodes) AS code, _id FROM societies)
SELECT code, count(*) AS accounts, list_sort(list(_id)) AS account_ids
FROM p WHERE code IS NOT NULL GROUP BY code HAVING count(*) >= 2""",
    "negotiated_code_usage": """
WITH r AS (SELECT _id, settings.hotel.SAB AS hotel, settings.flight.sabre.vendor AS flights FROM societies
           WHERE status = 0 AND (name IS NULL OR NOT regexp_matches(name, 'newrest', 'i'))),
c AS (SELECT 'hotel' AS kind, unnest(hotel) AS code, _id FROM r
      UNION ALL SELECT 'flight', unnest(flights), _id FROM r)
SELECT kind, code, count(DISTINCT _id) AS accounts FROM c WHERE code IS NOT NULL GROUP BY ALL""",
    "account_settings_flat": """
SELECT _id AS societyId, CAST(coalesce(len(settings.subscriptions), 0) AS INTEGER) AS plans,
  list_filter(list_transform(settings.subscriptions, lambda x: x.name), lambda n: n IS NOT NULL) AS plan_names,
  CAST(coalesce(len(settings.hotel.SAB), 0) AS INTEGER) AS hotel_codes,
  CAST(coalesce(len(settings.flight.sabre.vendor), 0) AS INTEGER) AS flight_vendors,
  settings.amex.cardHolderName IS NOT NULL AS has_card, settings.config.ssoConnect AS sso,
  CAST(coalesce(len(billings), 0) AS INTEGER) AS entities,
  CAST(coalesce(len(list_filter(billings, lambda b: b.mandatId IS NOT NULL AND b.mandatId <> '')), 0) AS INTEGER) AS mandates
FROM societies""",
    "plan_price_check": """
WITH b AS (
  SELECT _id AS societyId, sub_price,
    CASE WHEN regexp_full_match(trim(sub_price), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN CAST(trim(sub_price) AS DOUBLE) END AS sub_price_value,
    list_filter(settings.subscriptions, lambda x: x.price.amount IS NOT NULL)[1].price.amount AS pack_price
  FROM societies WHERE status = 0)
SELECT societyId, sub_price, sub_price_value, pack_price,
  CASE WHEN sub_price_value IS NULL THEN 'unparsable' ELSE 'mismatch' END AS state
FROM b WHERE pack_price IS NOT NULL AND (sub_price_value IS NULL OR sub_price_value <> CAST(pack_price AS DOUBLE))""",
    "ingest_billings": """
SELECT _id, companyId,
  CASE WHEN regexp_full_match(companyId, '[0-9a-fA-F]{24}') THEN lower(companyId) END AS account_id,
  CASE WHEN companyId IS NULL THEN 'missing'
       WHEN NOT regexp_full_match(companyId, '[0-9a-fA-F]{24}') THEN 'malformed'
       WHEN lower(companyId) NOT IN (SELECT _id FROM societies) THEN 'orphan' ELSE 'ok' END AS ref_state,
  status, lower(trim(status)) AS status_norm, raison, address.label AS address, service, mandatId, createdAt
FROM billings""",
    "entity_reconciliation": """
WITH e AS (SELECT _id AS account, unnest(billings) AS b, generate_subscripts(billings, 1) AS pos FROM societies),
emb AS (SELECT * FROM (SELECT b._id AS entity_id, account, b.raison AS raison,
          row_number() OVER (PARTITION BY b._id ORDER BY account, pos) AS rn FROM e) WHERE rn = 1),
col AS (SELECT _id AS entity_id, CASE WHEN regexp_full_match(companyId, '[0-9a-fA-F]{24}') THEN lower(companyId) END AS account,
          raison FROM billings)
SELECT coalesce(emb.entity_id, col.entity_id) AS entity_id,
  CASE WHEN emb.entity_id IS NOT NULL AND col.entity_id IS NOT NULL THEN 'both'
       WHEN emb.entity_id IS NOT NULL THEN 'embedded_only' ELSE 'collection_only' END AS "where",
  emb.account AS embedded_account, col.account AS collection_account,
  CASE WHEN emb.entity_id IS NOT NULL AND col.entity_id IS NOT NULL THEN emb.raison IS NOT DISTINCT FROM col.raison END AS same_raison,
  CASE WHEN emb.entity_id IS NOT NULL AND col.entity_id IS NOT NULL THEN emb.account IS NOT DISTINCT FROM col.account END AS same_account
FROM emb FULL OUTER JOIN col ON emb.entity_id = col.entity_id""",
}


def unbilled_accounts_sql(monthly_spend_sql: str) -> str:
    """DuckDB statement of the unbilled active accounts."""
    return f"""
WITH ms AS ({monthly_spend_sql}),
cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY _id ORDER BY updatedAt DESC) AS rn FROM bills) WHERE rn = 1)
SELECT s._id AS societyId, replace(s.name, '+Simple', 'Plus Simple') AS societyName, s.createdAt,
  (SELECT count(*) FROM cur WHERE regexp_full_match(cur.societyId, '[0-9a-fA-F]{{24}}') AND lower(cur.societyId) = s._id) AS other_bills
FROM societies s WHERE s.status = 0 AND s._id NOT IN (SELECT societyId FROM ms)"""


def entity_cluster_spend(clusters: DataFrame, spend: DataFrame) -> DataFrame:
    """Size and spend of each cluster of accounts sharing billing entities:
    accounts, billed accounts, total spend and billed months span."""
    per_account = spend.groupBy("societyId").agg(
        F.sum("totalAmount").alias("total"), F.min("yearMonth").alias("first_month"),
        F.max("yearMonth").alias("last_month"))
    j = clusters.join(per_account, "societyId", "left")
    return j.groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("accounts"), F.count("total").alias("billed_accounts"),
        F.coalesce(F.sum("total"), F.lit(0)).cast("decimal(18,2)").alias("total"),
        F.min("first_month").alias("first_month"), F.max("last_month").alias("last_month"))
