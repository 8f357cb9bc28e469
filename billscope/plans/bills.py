"""From landed bill copies to current bills, quarantine and monthly spend.

Landed bills are versioned documents: the same ``_id`` arrives several times
(later ``updatedAt``), sometimes as exact copies.  Every bill report first
reduces the copies to the current version per ``_id``.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, functions as F

from billscope.functions import is_object_id, object_id_key, plus_simple, utc_month
from billscope.operators.versions import latest_versions

#: Bills that count as spend: monthly summary bills created strictly after
#: the start of the first reported fiscal year.
SUMMARY_BILL_TYPE = "resume"
SPEND_CUTOFF = datetime(2022, 10, 1, tzinfo=timezone.utc)

#: Columns of a landed bill that the spend reports need.
_SPEND_COLUMNS = ["_id", "type", "societyId", "createdAt", "updatedAt", "price"]


def current_bills(bills: DataFrame, with_copies: bool = False) -> DataFrame:
    """Current version of every bill: the copy with the greatest updatedAt."""
    return latest_versions(bills, "_id", "updatedAt", "copies" if with_copies else None)


def _validity(df: DataFrame) -> DataFrame:
    bad_key = F.col("societyId").isNotNull() & ~F.coalesce(is_object_id("societyId"), F.lit(False))
    return df.withColumn(
        "reason",
        F.when(F.col("createdAt").isNull(), F.lit("missing_createdAt"))
        .when(bad_key, F.lit("bad_societyId")))


def clean_bills(bills: DataFrame) -> DataFrame:
    """Current valid bills with a lower-cased account key, amount, currency
    and UTC month; invalid versions are left to :func:`bill_quarantine`."""
    cur = _validity(current_bills(bills)).where(F.col("reason").isNull())
    return cur.select(
        "_id", "number", "type",
        F.lower("societyId").alias("societyId"),
        "createdAt", "updatedAt",
        F.col("price.amount").alias("amount"),
        F.col("price.currency").alias("currency"),
        "landedAt",
        utc_month("createdAt").alias("month"),
    )


def bill_quarantine(bills: DataFrame) -> DataFrame:
    """Bills whose current version is unusable, with the reason and the
    number of landed copies of the id."""
    cur = _validity(current_bills(bills.select(
        "_id", "societyId", "type", "createdAt", "updatedAt"), with_copies=True))
    return cur.where(F.col("reason").isNotNull()).select(
        "_id", "reason", "societyId", "type", "createdAt", "updatedAt", "copies")


def qualifying_spend_bills(bills: DataFrame, bill_type: str = SUMMARY_BILL_TYPE,
                           cutoff: datetime = SPEND_CUTOFF) -> DataFrame:
    """Current bills that count as spend: ``key`` (normalised account id),
    ``yearMonth`` (UTC) and ``amount``.

    Filters apply to the current version, so they run after the version
    reduction; only the needed columns are read.
    """
    cur = current_bills(bills.select(*_SPEND_COLUMNS))
    return cur.where(
        (F.col("type") == F.lit(bill_type)) & (F.col("createdAt") > F.lit(cutoff))
    ).select(
        object_id_key("societyId").alias("key"),
        utc_month("createdAt").alias("yearMonth"),
        F.col("price.amount").alias("amount"),
        F.col("price.currency").alias("currency"),
        "createdAt",
    ).where(F.col("key").isNotNull())


def monthly_totals(spend_bills: DataFrame) -> DataFrame:
    """Exact sum per (key, yearMonth); 0 when every amount is null.

    Aggregating before the account join keeps the join to one row per
    account-month, so an account holding a large share of bills cannot skew it
    (the partial aggregate collapses its rows on the map side)."""
    return spend_bills.groupBy("key", "yearMonth").agg(
        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(18,2)").alias("totalAmount"))


def label_accounts(totals: DataFrame, societies: DataFrame) -> DataFrame:
    """Inner join of per-account rows to accounts, with the fixed name."""
    acc = societies.select(F.col("_id").alias("key"), plus_simple("name").alias("societyName"))
    return totals.join(acc, "key", "inner")


def monthly_spend(bills: DataFrame, societies: DataFrame,
                  bill_type: str = SUMMARY_BILL_TYPE,
                  cutoff: datetime = SPEND_CUTOFF) -> DataFrame:
    """Total of qualifying summary bills per account and UTC month."""
    totals = monthly_totals(qualifying_spend_bills(bills, bill_type, cutoff))
    return spend_rows(label_accounts(totals, societies))


def spend_rows(labelled: DataFrame) -> DataFrame:
    """Final column layout of monthly spend from (key, yearMonth,
    totalAmount, societyName)."""
    return labelled.select(
        "totalAmount", "societyName",
        F.col("key").alias("societyId"),
        "yearMonth",
        F.substring("yearMonth", 1, 4).cast("int").alias("year"),
        F.substring("yearMonth", 6, 2).cast("int").alias("month"),
    )


#: DuckDB statement of monthly spend over the landed tables, used by the
#: tests as an independent statement of what :func:`monthly_spend` returns.
MONTHLY_SPEND_SQL = """
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY _id ORDER BY updatedAt DESC) AS rn FROM bills
  ) WHERE rn = 1
), q AS (
  SELECT lower(societyId) AS societyId,
         strftime(timezone('UTC', createdAt), '%Y-%m') AS yearMonth,
         price.amount AS amount
  FROM cur
  WHERE type = 'resume'
    AND createdAt > TIMESTAMPTZ '2022-10-01 00:00:00+00'
    AND regexp_full_match(societyId, '[0-9a-fA-F]{24}')
)
SELECT CAST(coalesce(sum(q.amount), 0) AS DECIMAL(18,2)) AS totalAmount,
       replace(s.name, '+Simple', 'Plus Simple') AS societyName,
       q.societyId, q.yearMonth,
       CAST(substr(q.yearMonth, 1, 4) AS INTEGER) AS year,
       CAST(substr(q.yearMonth, 6, 2) AS INTEGER) AS month
FROM q JOIN societies s ON s._id = q.societyId
GROUP BY q.societyId, q.yearMonth, s.name
"""

#: DuckDB statement of the current valid bills.
CLEAN_BILLS_SQL = """
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY _id ORDER BY updatedAt DESC) AS rn FROM bills
  ) WHERE rn = 1
)
SELECT _id, number, type, lower(societyId) AS societyId, createdAt, updatedAt,
       price.amount AS amount, price.currency AS currency, landedAt,
       strftime(timezone('UTC', createdAt), '%Y-%m') AS month
FROM cur
WHERE createdAt IS NOT NULL
  AND (societyId IS NULL OR regexp_full_match(societyId, '[0-9a-fA-F]{24}'))
"""

#: DuckDB statement of the bill quarantine.
BILL_QUARANTINE_SQL = """
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY _id ORDER BY updatedAt DESC) AS rn,
              count(*) OVER (PARTITION BY _id) AS copies
    FROM bills
  ) WHERE rn = 1
)
SELECT _id,
       CASE WHEN createdAt IS NULL THEN 'missing_createdAt' ELSE 'bad_societyId' END AS reason,
       societyId, type, createdAt, updatedAt, copies
FROM cur
WHERE createdAt IS NULL
   OR (societyId IS NOT NULL AND NOT regexp_full_match(societyId, '[0-9a-fA-F]{24}'))
"""


def monthly_spend_from_current(current: DataFrame, societies: DataFrame,
                               bill_type: str = SUMMARY_BILL_TYPE,
                               cutoff: datetime = SPEND_CUTOFF) -> DataFrame:
    """Monthly spend from the landed current-bill table (:func:`clean_bills`
    output, partitioned by ``month``): versions are already reduced and keys
    normalised, so this is a filter and one aggregate.  The month condition
    lets the scan skip partitions before the cut-off."""
    first_month = cutoff.astimezone(timezone.utc).strftime("%Y-%m")
    q = current.where(
        (F.col("month") >= first_month) & (F.col("type") == F.lit(bill_type))
        & (F.col("createdAt") > F.lit(cutoff)) & F.col("societyId").isNotNull()
    ).select(F.col("societyId").alias("key"), F.col("month").alias("yearMonth"), "amount")
    return spend_rows(label_accounts(monthly_totals(q), societies))
