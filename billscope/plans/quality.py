"""Bill data quality: dirt counts, orphans, duplicates, late and revised
versions, restatements, and per-day and per-currency spend."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, functions as F

from billscope.functions import is_object_id, object_id_key, utc_date, utc_month
from billscope.plans.bills import (
    SPEND_CUTOFF, SUMMARY_BILL_TYPE, current_bills, label_accounts, monthly_spend, qualifying_spend_bills,
)

STANDARD_TYPES = ("resume", "detail", "credit", "proforma")
DEFAULT_LATENESS = timedelta(hours=72)


def _zero() -> F.Column:
    return F.lit(0).cast("decimal(18,2)")


def _valid_key() -> F.Column:
    return F.coalesce(is_object_id("societyId"), F.lit(False))


def daily_spend(bills: DataFrame) -> DataFrame:
    """Spend per account and UTC day over all current bill types, with the
    number of bills of each type."""
    cur = current_bills(bills.select("_id", "type", "societyId", "createdAt", "updatedAt", "price"))
    valid = cur.where(F.col("createdAt").isNotNull() & _valid_key()).select(
        F.lower("societyId").alias("societyId"), utc_date("createdAt").alias("day"),
        F.coalesce("type", F.lit("(null)")).alias("t"), F.col("price.amount").alias("amount"))
    per_type = valid.groupBy("societyId", "day", "t").agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amount"))
    return daily_layout(per_type)


def daily_layout(per_type: DataFrame) -> DataFrame:
    """One row per account and day from one per type (``t``, ``n``, ``amount``)."""
    return per_type.groupBy("societyId", "day").agg(
        F.sum("n").alias("bills"),
        F.coalesce(F.sum("amount"), _zero()).cast("decimal(18,2)").alias("amount"),
        F.map_from_entries(F.collect_list(F.struct("t", "n"))).alias("type_counts"))


def spend_by_currency(bills: DataFrame) -> DataFrame:
    """Qualifying spend per month and currency, known account or not."""
    q = qualifying_spend_bills(bills)
    return q.groupBy("yearMonth", "currency").agg(
        F.count(F.lit(1)).alias("bills"),
        F.coalesce(F.sum("amount"), _zero()).cast("decimal(18,2)").alias("amount"),
        F.count_distinct("key").alias("accounts"))


def bill_quality_counts(bills: DataFrame, societies: DataFrame) -> DataFrame:
    """Counts of each kind of dirt in the landed bills, one row per check."""
    per_version = bills.groupBy("_id", "updatedAt").agg(F.count(F.lit(1)).alias("c"))
    per_bill = per_version.groupBy("_id").agg(F.sum("c").alias("rows"), F.count(F.lit(1)).alias("versions"))
    landed = per_bill.agg(
        F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("bills"),
        F.sum("versions").alias("versions"), F.count_if(F.col("versions") >= 2).alias("revised_bills"))
    cur = current_bills(bills.select("_id", "type", "societyId", "createdAt", "updatedAt", "price"))
    sid, amount = F.col("societyId"), F.col("price.amount")
    # Counted per account id first, so the join has one row for each.
    per_account = cur.groupBy(object_id_key("societyId").alias("key")).agg(
        F.count_if(sid.isNull()).alias("null_societyId"),
        F.count_if(sid.isNotNull() & ~_valid_key()).alias("malformed_societyId"),
        F.count_if(_valid_key() & (sid != F.lower(sid))).alias("uppercase_societyId"),
        F.count_if(_valid_key()).alias("orphan_societyId"),
        F.count_if(F.col("createdAt").isNull()).alias("null_createdAt"),
        F.count_if(F.col("price").isNull()).alias("null_price"),
        F.count_if(F.col("price").isNotNull() & amount.isNull()).alias("null_amount"),
        F.count_if(F.col("type").isNotNull() & ~F.col("type").isin(*STANDARD_TYPES)).alias("nonstandard_type"),
        F.count_if(F.col("type").isNull()).alias("null_type"),
        F.count_if(amount < 0).alias("negative_amount"),
        F.count_if(amount == 0).alias("zero_amount"))
    known = societies.select(F.col("_id").alias("key"), F.lit(True).alias("known"))
    orphans = F.when(F.col("known").isNull(), F.col("orphan_societyId"))
    checks = per_account.join(known, "key", "left").withColumn("orphan_societyId", orphans).agg(
        *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in per_account.columns[1:]))
    landed = landed.withColumn("repeated_copies", F.col("rows") - F.col("versions"))
    order = ["rows", "bills", "versions", "repeated_copies", "revised_bills"]

    def as_rows(df: DataFrame, names: list[str]) -> DataFrame:
        pairs = [F.struct(F.lit(n).alias("check"), F.col(n).cast("long").alias("count")) for n in names]
        return df.select(F.inline(F.array(*pairs)))

    landed_rows = as_rows(landed, order)
    check_rows = as_rows(checks, checks.columns)
    return landed_rows.unionByName(check_rows)


def orphan_bills(bills: DataFrame, societies: DataFrame) -> DataFrame:
    """Current bills whose well-formed account id matches no account."""
    cur = current_bills(bills.select("_id", "type", "societyId", "createdAt", "updatedAt", "price"))
    keyed = cur.select(object_id_key("societyId").alias("societyId"), "type", "createdAt",
                       F.col("price.amount").alias("amount")).where(F.col("societyId").isNotNull())
    accounts = keyed.groupBy("societyId").agg(
        F.count(F.lit(1)).alias("bills"), F.count_if(F.col("type") == "resume").alias("resume_bills"),
        F.coalesce(F.sum("amount"), _zero()).cast("decimal(18,2)").alias("amount"),
        F.min("createdAt").alias("first_created"), F.max("createdAt").alias("last_created"))
    return accounts.join(societies.select(F.col("_id").alias("societyId")), "societyId", "left_anti")


def duplicate_bill_audit(bills: DataFrame) -> DataFrame:
    """Bill versions landed more than once."""
    return bills.groupBy("_id", "updatedAt").agg(
        F.count(F.lit(1)).alias("copies"), F.min("landedAt").alias("first_landed"),
        F.max("landedAt").alias("last_landed")).where(F.col("copies") > 1)


def bill_versions(bills: DataFrame) -> DataFrame:
    """One row per version (_id, updatedAt) with its earliest landing time."""
    return bills.groupBy("_id", "updatedAt").agg(
        F.min("landedAt").alias("landedAt"), F.first("type").alias("type"),
        F.first("societyId").alias("societyId"), F.first("createdAt").alias("createdAt"),
        F.first("price.amount").alias("amount"))


def late_bill_report(bills: DataFrame, lateness: timedelta = DEFAULT_LATENESS) -> DataFrame:
    """Per month of creation: versions, late versions and late spend."""
    v = bill_versions(bills).where(F.col("createdAt").isNotNull())
    late = F.col("landedAt") > F.col("createdAt") + F.lit(lateness)
    out = v.groupBy(utc_month("createdAt").alias("yearMonth")).agg(
        F.count(F.lit(1)).alias("versions"), F.count_if(late).alias("late"),
        F.coalesce(F.sum(F.when(late & (F.col("type") == "resume"), F.col("amount"))), _zero())
        .cast("decimal(18,2)").alias("late_resume_amount"))
    return out.select("yearMonth", "versions", "late", (F.col("late") / F.col("versions")).alias("late_share"),
                      "late_resume_amount")


def bill_revisions(bills: DataFrame) -> DataFrame:
    """Bills revised after first landing: first and current version compared."""
    v = bills.select("_id", "updatedAt", F.struct(F.col("price.amount").alias("amount"), "type", "societyId").alias("f"))
    g = v.groupBy("_id").agg(
        F.count_distinct("updatedAt").alias("versions"), F.min("updatedAt").alias("first_updated"),
        F.max("updatedAt").alias("last_updated"), F.min_by("f", "updatedAt").alias("a"),
        F.max_by("f", "updatedAt").alias("b")).where(F.col("versions") >= 2)
    return g.select(
        "_id", "versions", "first_updated", "last_updated",
        F.col("a.amount").alias("first_amount"), F.col("b.amount").alias("last_amount"),
        F.col("a.type").alias("first_type"), F.col("b.type").alias("last_type"),
        (~F.col("a.amount").eqNullSafe(F.col("b.amount"))).alias("amount_changed"),
        (~F.col("a.type").eqNullSafe(F.col("b.type"))).alias("type_changed"),
        (~F.col("a.societyId").eqNullSafe(F.col("b.societyId"))).alias("society_changed"))


def spend_restatements(bills: DataFrame, societies: DataFrame, cut: datetime) -> DataFrame:
    """Account-months whose spend changed once bills landed after ``cut``."""
    before = monthly_spend(bills.where(F.col("landedAt") <= F.lit(cut)), societies) \
        .select("societyId", "yearMonth", F.col("totalAmount").alias("amount_before"))
    after = monthly_spend(bills, societies).select("societyId", "yearMonth", F.col("totalAmount").alias("amount_after"))
    j = before.join(after, ["societyId", "yearMonth"], "full_outer")
    return j.where(~F.col("amount_before").eqNullSafe(F.col("amount_after"))).select(
        "societyId", "yearMonth", "amount_before", "amount_after",
        (F.coalesce("amount_after", _zero()) - F.coalesce("amount_before", _zero())).cast("decimal(18,2)").alias("change"))


def approx_active_accounts(bills: DataFrame, lg_k: int = 12) -> DataFrame:
    """Approximate distinct accounts billed per month, from an HLL sketch per
    month over every landed row.  Sketches are small and mergeable, so
    daily runs can union stored monthly sketches instead of rescanning."""
    rows = bills.where(F.col("createdAt").isNotNull() & _valid_key()).select(
        utc_month("createdAt").alias("yearMonth"), F.lower("societyId").alias("k"))
    return rows.groupBy("yearMonth").agg(F.hll_sketch_agg("k", lg_k).alias("sketch")).select(
        "yearMonth", F.hll_sketch_estimate("sketch").alias("accounts"))


def unsummarised_bills(bills: DataFrame, societies: DataFrame, alerts: DataFrame) -> DataFrame:
    """Accounts with detail or credit bills created after their latest summary bill (or
    without any summary): activity that monthly spend doesn't show yet.  ``alerted``
    tells whether ``alerts`` (inactivity alerts) lists the account all the same."""
    key = object_id_key("societyId")
    current = current_bills(bills.select("_id", "type", "societyId", "createdAt", "updatedAt", "price")).where(
        F.col("type").isin(SUMMARY_BILL_TYPE, "detail", "credit") & (F.col("createdAt") > F.lit(SPEND_CUTOFF)) & key.isNotNull()) \
        .select(key.alias("key"), (F.col("type") == SUMMARY_BILL_TYPE).alias("summary"), "createdAt", "price.amount")
    last = current.where("summary").groupBy("key").agg(F.max("createdAt").alias("last_summary"))
    open_ = current.where("not summary").join(last, "key", "left").where("last_summary is null or createdAt > last_summary") \
        .groupBy("key").agg(F.max("last_summary").alias("last_summary"), F.count(F.lit(1)).alias("bills"),
                            F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(18,2)").alias("amount"), F.min("createdAt").alias("oldest"))
    listed = alerts.select(F.col("societyId").alias("key"), F.lit(True).alias("alerted"))
    return label_accounts(open_, societies).join(listed, "key", "left").select(
        F.col("key").alias("societyId"), "societyName", "last_summary", "bills", "amount", "oldest",
        F.coalesce("alerted", F.lit(False)).alias("alerted"))


def unsummarised_bills_sql(alerts_sql: str) -> str:
    """DuckDB statement of :func:`unsummarised_bills`."""
    return f"""
WITH al AS ({alerts_sql}),
q AS (SELECT lower(societyId) AS k, type, createdAt, price.amount AS amount
  FROM (SELECT * FROM bills QUALIFY row_number() OVER (PARTITION BY _id ORDER BY updatedAt DESC) = 1)
  WHERE createdAt > TIMESTAMPTZ '2022-10-01 00:00:00+00' AND regexp_full_match(societyId, '[0-9a-fA-F]{{24}}')),
l AS (SELECT k, max(createdAt) AS t FROM q WHERE type = 'resume' GROUP BY k)
SELECT q.k AS societyId, replace(s.name, '+Simple', 'Plus Simple') AS societyName, l.t AS last_summary, count(*) AS bills,
  CAST(coalesce(sum(amount), 0) AS DECIMAL(18,2)) AS amount, min(q.createdAt) AS oldest, q.k IN (SELECT societyId FROM al) AS alerted
FROM q JOIN societies s ON s._id = q.k LEFT JOIN l ON l.k = q.k
WHERE type IN ('detail', 'credit') AND (l.t IS NULL OR q.createdAt > l.t) GROUP BY q.k, s.name, l.t"""


_CURRENT_BILLS_SQL = """cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY _id ORDER BY updatedAt DESC) AS rn FROM bills) WHERE rn = 1
)"""

#: DuckDB statements of the bill quality reports, used by the tests.
QUALITY_SQL = {
    "daily_spend": f"""WITH {_CURRENT_BILLS_SQL},
v AS (SELECT lower(societyId) AS societyId, CAST(timezone('UTC', createdAt) AS DATE) AS day,
        coalesce(type, '(null)') AS t, price.amount AS amount
      FROM cur WHERE createdAt IS NOT NULL AND regexp_full_match(societyId, '[0-9a-fA-F]{{24}}')),
pt AS (SELECT societyId, day, t, count(*) AS n FROM v GROUP BY ALL)
SELECT societyId, day, count(*) AS bills, CAST(coalesce(sum(amount), 0) AS DECIMAL(18,2)) AS amount,
  (SELECT map_from_entries(list((pt.t, pt.n))) FROM pt WHERE pt.societyId = v.societyId AND pt.day = v.day) AS type_counts
FROM v GROUP BY societyId, day""",
    "spend_by_currency": f"""WITH {_CURRENT_BILLS_SQL}
SELECT strftime(timezone('UTC', createdAt), '%Y-%m') AS yearMonth, price.currency AS currency, count(*) AS bills,
  CAST(coalesce(sum(price.amount), 0) AS DECIMAL(18,2)) AS amount, count(DISTINCT lower(societyId)) AS accounts
FROM cur WHERE type = 'resume' AND createdAt > TIMESTAMPTZ '2022-10-01 00:00:00+00'
  AND regexp_full_match(societyId, '[0-9a-fA-F]{{24}}') GROUP BY ALL""",
    "bill_quality_counts": f"""WITH {_CURRENT_BILLS_SQL},
vs AS (SELECT _id, count(DISTINCT updatedAt) AS n FROM bills GROUP BY _id),
c AS (SELECT cur.*, regexp_full_match(societyId, '[0-9a-fA-F]{{24}}') AS ok,
        EXISTS (SELECT 1 FROM societies s WHERE s._id = lower(cur.societyId)) AS known FROM cur)
SELECT * FROM (VALUES
  ('rows', (SELECT count(*) FROM bills)),
  ('bills', (SELECT count(DISTINCT _id) FROM bills)),
  ('versions', (SELECT count(*) FROM (SELECT DISTINCT _id, updatedAt FROM bills))),
  ('repeated_copies', (SELECT count(*) FROM bills) - (SELECT count(*) FROM (SELECT DISTINCT _id, updatedAt FROM bills))),
  ('revised_bills', (SELECT count(*) FROM vs WHERE n >= 2)),
  ('null_societyId', (SELECT count(*) FROM c WHERE societyId IS NULL)),
  ('malformed_societyId', (SELECT count(*) FROM c WHERE societyId IS NOT NULL AND NOT ok)),
  ('uppercase_societyId', (SELECT count(*) FROM c WHERE ok AND societyId <> lower(societyId))),
  ('orphan_societyId', (SELECT count(*) FROM c WHERE ok AND NOT known)),
  ('null_createdAt', (SELECT count(*) FROM c WHERE createdAt IS NULL)),
  ('null_price', (SELECT count(*) FROM c WHERE price IS NULL)),
  ('null_amount', (SELECT count(*) FROM c WHERE price IS NOT NULL AND price.amount IS NULL)),
  ('nonstandard_type', (SELECT count(*) FROM c WHERE type IS NOT NULL AND type NOT IN ('resume', 'detail', 'credit', 'proforma'))),
  ('null_type', (SELECT count(*) FROM c WHERE type IS NULL)),
  ('negative_amount', (SELECT count(*) FROM c WHERE price.amount < 0)),
  ('zero_amount', (SELECT count(*) FROM c WHERE price.amount = 0))
) AS t("check", "count")""",
    "orphan_bills": f"""WITH {_CURRENT_BILLS_SQL}
SELECT lower(societyId) AS societyId, count(*) AS bills, count(*) FILTER (WHERE type = 'resume') AS resume_bills,
  CAST(coalesce(sum(price.amount), 0) AS DECIMAL(18,2)) AS amount, min(createdAt) AS first_created, max(createdAt) AS last_created
FROM cur WHERE regexp_full_match(societyId, '[0-9a-fA-F]{{24}}')
  AND lower(societyId) NOT IN (SELECT _id FROM societies) GROUP BY 1""",
    "duplicate_bill_audit": """
SELECT _id, updatedAt, count(*) AS copies, min(landedAt) AS first_landed, max(landedAt) AS last_landed
FROM bills GROUP BY _id, updatedAt HAVING count(*) > 1""",
    "late_bill_report": """WITH v AS (
  SELECT _id, updatedAt, min(landedAt) AS landedAt, any_value(createdAt) AS createdAt, any_value(type) AS type,
    any_value(price.amount) AS amount FROM bills GROUP BY _id, updatedAt)
SELECT strftime(timezone('UTC', createdAt), '%Y-%m') AS yearMonth, count(*) AS versions,
  count(*) FILTER (WHERE landedAt > createdAt + INTERVAL 72 HOUR) AS late,
  count(*) FILTER (WHERE landedAt > createdAt + INTERVAL 72 HOUR) / count(*) AS late_share,
  CAST(coalesce(sum(amount) FILTER (WHERE landedAt > createdAt + INTERVAL 72 HOUR AND type = 'resume'), 0) AS DECIMAL(18,2)) AS late_resume_amount
FROM v WHERE createdAt IS NOT NULL GROUP BY 1""",
    "bill_revisions": """WITH v AS (SELECT DISTINCT _id, updatedAt, type, societyId, price.amount AS amount FROM bills),
r AS (SELECT *, row_number() OVER (PARTITION BY _id ORDER BY updatedAt) AS a,
             row_number() OVER (PARTITION BY _id ORDER BY updatedAt DESC) AS b, count(*) OVER (PARTITION BY _id) AS n FROM v)
SELECT f._id, f.n AS versions, f.updatedAt AS first_updated, l.updatedAt AS last_updated, f.amount AS first_amount,
  l.amount AS last_amount, f.type AS first_type, l.type AS last_type,
  f.amount IS DISTINCT FROM l.amount AS amount_changed, f.type IS DISTINCT FROM l.type AS type_changed,
  f.societyId IS DISTINCT FROM l.societyId AS society_changed
FROM r f JOIN r l ON l._id = f._id AND l.b = 1 WHERE f.a = 1 AND f.n >= 2""",
}


def spend_restatements_sql(monthly_spend_sql: str, cut: str = "2026-06-01 00:00:00+00") -> str:
    """DuckDB statement of the restatements: monthly spend over rows landed
    by ``cut`` against monthly spend over all rows."""
    before_sql = monthly_spend_sql.replace("FROM bills", f"FROM bills WHERE landedAt <= TIMESTAMPTZ '{cut}'")
    return f"""
WITH a AS ({monthly_spend_sql}), b AS ({before_sql})
SELECT coalesce(a.societyId, b.societyId) AS societyId, coalesce(a.yearMonth, b.yearMonth) AS yearMonth,
  b.totalAmount AS amount_before, a.totalAmount AS amount_after,
  CAST(coalesce(a.totalAmount, 0) - coalesce(b.totalAmount, 0) AS DECIMAL(18,2)) AS change
FROM a FULL OUTER JOIN b ON a.societyId = b.societyId AND a.yearMonth = b.yearMonth
WHERE a.totalAmount IS DISTINCT FROM b.totalAmount"""
