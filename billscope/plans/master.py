"""One record per account from all sources: its name and origin, and its health."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, functions as F

from billscope.functions import object_id_key, percent_change, plus_simple
from billscope.plans.bills import current_bills
from billscope.plans.consumption import inactivity_alerts
from billscope.plans.history import month_index


def account_master(societies: DataFrame, orgs: DataFrame, bills: DataFrame) -> DataFrame:
    """Every account id known to the account store, the CRM or the bills, with a name.

    ``orgs`` are the organisations of the latest fetch run (``org_id``, ``name``,
    ``cf_society``).  The name is the account's own or, if that is blank, that of the
    linked organisation with the smallest id that has one; ``name_source`` tells which.
    All sources meet in one aggregate, so an account with a large part of all bills
    adds one row per task."""
    nothing = F.lit(None)

    def rows(frame: DataFrame, key: Column, source: str, name: Column = nothing, org: Column = nothing, status: Column = nothing) -> DataFrame:
        known = F.when(F.trim(name.cast("string")) != "", F.struct(
            F.lit(source == "crm").alias("later"), org.cast("long").alias("org"), name.cast("string").alias("name")))
        return frame.select(key.alias("societyId"), F.lit(source).alias("source"), known.alias("known"), status.cast("int").alias("status")) \
            .where("societyId is not null")

    seen = rows(societies, F.col("_id"), "account", plus_simple("name"), status=F.col("status")) \
        .unionByName(rows(orgs, object_id_key("cf_society"), "crm", F.col("name"), F.col("org_id"))) \
        .unionByName(rows(current_bills(bills.select("_id", "updatedAt", "societyId")), object_id_key("societyId"), "bill"))
    first = F.min("known")
    return seen.groupBy("societyId").agg(
        first.getField("name").alias("societyName"), F.when(first.getField("later"), "crm").when(first.isNotNull(), "account").alias("name_source"),
        F.max("status").alias("status"), *(F.max(F.col("source") == s).alias(f"in_{s}s" if s != "crm" else "in_crm") for s in ("account", "crm", "bill")))


def spend_trend(spend: DataFrame, as_of: date, months: int = 3) -> DataFrame:
    """Per account of ``spend``, the percentage change of its total over the ``months``
    before ``as_of``'s month against as many before those."""
    age = F.lit(as_of.year * 12 + as_of.month - 1) - month_index("yearMonth")

    def total(low: int) -> Column:
        return F.coalesce(F.sum(F.when(age.between(low, low + months - 1), F.col("totalAmount"))), F.lit(0))

    return spend.groupBy("societyId").agg(total(1).alias("now"), total(1 + months).alias("before")) \
        .select("societyId", percent_change("now", "before", rounded=False).alias("trend_pct"))


#: Share of each input in the health score.
HEALTH_WEIGHTS = {"inactive_months": 0.35, "churn_probability": 0.3, "trend_pct": 0.2, "company_status": 0.15}


def health_score(weights: dict[str, float] = HEALTH_WEIGHTS) -> Column:
    """From 0 (worst) to 100: a weighted mean of how well the account does by each
    input.  Each part falls strictly as its input gets worse; an unknown input counts
    as halfway."""
    trend, status = F.col("trend_pct"), F.col("company_status")
    parts = {
        "inactive_months": 1 / (1 + F.col("inactive_months")),
        "churn_probability": 1 - F.col("churn_probability"),
        "trend_pct": F.when(trend == float("inf"), 1.0).otherwise(0.5 + trend / (2 * (100 + F.abs(trend)))),
        "company_status": F.when(status == "ACTIF", 1.0).when(status == "INACTIF", 0.0),
    }
    score = F.lit(0.0)
    for name, weight in weights.items():
        score = score + F.lit(100 * weight) * F.coalesce(parts[name], F.lit(0.5))
    return score


def account_health_score(societies: DataFrame, spend: DataFrame, orgs: DataFrame, churn: DataFrame, as_of: date) -> DataFrame:
    """Every account with its months without spend, spend trend, CRM status, churn
    probability and the score they make.

    ``orgs`` are the latest run's organisations, ``churn`` has ``societyId`` and
    ``churn_probability``.  Accounts never billed have no months and no trend."""
    silent = inactivity_alerts(spend, as_of).select("societyId", "warning_month")
    status = orgs.groupBy(object_id_key("cf_society").alias("societyId")).agg(F.min_by("company_status", "org_id").alias("company_status"))
    joined = societies.select(F.col("_id").alias("societyId")).join(spend_trend(spend, as_of), "societyId", "left")
    for table in (silent, status, churn.select("societyId", "churn_probability")):
        joined = joined.join(table, "societyId", "left")
    months = F.when(F.col("trend_pct").isNotNull(), F.coalesce("warning_month", F.lit(0)))
    return joined.withColumn("inactive_months", months).select(
        "societyId", "inactive_months", "trend_pct", "company_status", "churn_probability", health_score().alias("score"))


ACCOUNT_MASTER_SQL = """
SELECT id AS societyId,
  coalesce(own, (SELECT name FROM o WHERE o.link = id AND trim(name, ' ') <> '' ORDER BY org_id LIMIT 1)) AS societyName,
  CASE WHEN own IS NOT NULL THEN 'account'
       WHEN EXISTS (SELECT 1 FROM o WHERE o.link = id AND trim(name, ' ') <> '') THEN 'crm' END AS name_source,
  status, known AS in_accounts, id IN (SELECT link FROM o WHERE link IS NOT NULL) AS in_crm, id IN (SELECT link FROM b WHERE link IS NOT NULL) AS in_bills
FROM (
  SELECT ids.id, s.status, s._id IS NOT NULL AS known, CASE WHEN trim(s.name, ' ') <> '' THEN replace(s.name, '+Simple', 'Plus Simple') END AS own
  FROM (SELECT _id AS id FROM societies UNION SELECT link FROM o UNION SELECT link FROM b) ids LEFT JOIN societies s ON s._id = ids.id
  WHERE ids.id IS NOT NULL)
"""


def account_master_sql(pages_sql: str) -> str:
    """DuckDB statement of :func:`account_master` over the landed tables."""
    return f"""
WITH p AS ({pages_sql}), u AS (SELECT *, max(run_at) OVER () AS last_run, max(run_at) OVER (PARTITION BY org_id) AS seen FROM p),
o AS (SELECT org_id, name, CASE WHEN regexp_full_match(cf_society, '[0-9a-fA-F]{{24}}') THEN lower(cf_society) END AS link
  FROM u WHERE seen = last_run QUALIFY row_number() OVER (PARTITION BY org_id ORDER BY update_time DESC NULLS LAST, run_at DESC, fetched_at DESC) = 1),
b AS (SELECT CASE WHEN regexp_full_match(societyId, '[0-9a-fA-F]{{24}}') THEN lower(societyId) END AS link
  FROM bills QUALIFY row_number() OVER (PARTITION BY _id ORDER BY updatedAt DESC) = 1)
{ACCOUNT_MASTER_SQL}"""
