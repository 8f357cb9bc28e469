"""CRM organisations linked to accounts and their spend."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window, functions as F

from billscope.functions import map_status_code, object_id_key, utc_date
from billscope.functions.unicode import folded_name
from billscope.plans.bills import qualifying_spend_bills
from billscope.plans.consumption import inactivity_streaks
from billscope.plans.crm import crm_org_latest
from billscope.sources.crm import crm_organisations, parse_crm_responses

DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"


def _month(d: date, shift: int = 0) -> str:
    t = d.year * 12 + d.month - 1 + shift
    return f"{t // 12:04d}-{t % 12 + 1:02d}"


def linked_orgs(responses: DataFrame, latest_only: bool = True) -> DataFrame:
    """Organisations of :func:`crm_org_latest` (by default only those in the
    latest run) with ``link``: the account id they name, if well-formed."""
    orgs = crm_org_latest(responses)
    if latest_only:
        orgs = orgs.where("in_latest_run")
    return orgs.withColumn("link", object_id_key("cf_society"))


def crm_reconciliation(societies: DataFrame, responses: DataFrame) -> DataFrame:
    """Accounts with no, one or several organisations, and organisation
    links naming no account."""
    links = linked_orgs(responses).where(F.col("link").isNotNull()) \
        .groupBy(F.col("link").alias("societyId")).agg(F.count(F.lit(1)).alias("orgs"))
    acc = societies.select(F.col("_id").alias("societyId"), F.lit(True).alias("in_accounts"))
    j = acc.join(links, "societyId", "full_outer")
    orgs = F.coalesce("orgs", F.lit(0).cast("long"))
    known = F.coalesce("in_accounts", F.lit(False))
    state = (F.when(~known, "unknown_account").when(orgs == 0, "no_org")
             .when(orgs == 1, "one_org").otherwise("many_orgs"))
    return j.select("societyId", known.alias("in_accounts"), orgs.alias("orgs"), state.alias("state"))


def unlinked_org_count(responses: DataFrame) -> DataFrame:
    """Number of latest-run organisations without a usable account link."""
    return linked_orgs(responses).agg(F.count_if(F.col("link").isNull()).alias("unlinked_orgs"))


def crm_name_match(societies: DataFrame, responses: DataFrame) -> DataFrame:
    """Accounts proposed for organisations without an account id, by equal
    folded names (Unicode NFC, case-folded, spacing normalised)."""
    orgs = linked_orgs(responses).where(F.col("cf_society").isNull() | (F.col("cf_society") == "")) \
        .select("org_id", F.col("name").alias("org_name"), folded_name("name").alias("k"))
    acc = societies.select(F.col("_id").alias("societyId"), F.col("name").alias("societyName"),
                           folded_name("name").alias("k"))
    pairs = orgs.where(F.col("k").isNotNull()).join(acc.where(F.col("k").isNotNull()), "k")
    cnt = F.count(F.lit(1)).over(Window.partitionBy("org_id"))
    return pairs.select("org_id", "org_name", "societyId", "societyName", cnt.alias("candidates"))


def manager_portfolio_spend(responses: DataFrame, fiscal: DataFrame) -> DataFrame:
    """Organisations, linked accounts and fiscal-year spend per account manager."""
    orgs = linked_orgs(responses)
    per_manager = orgs.groupBy("manager_name").agg(F.count(F.lit(1)).alias("orgs"))
    links = orgs.where(F.col("link").isNotNull()).select("manager_name", F.col("link").alias("societyId")).distinct()
    spend = links.join(fiscal.select("societyId", "fiscal_year", "total"), "societyId")
    per_year = spend.groupBy("manager_name", "fiscal_year").agg(
        F.count(F.lit(1)).alias("accounts"), F.sum("total").cast("decimal(18,2)").alias("total"))
    out = per_year.join(per_manager, per_year["manager_name"].eqNullSafe(per_manager["manager_name"]), "left")
    return out.select(per_year["manager_name"], "fiscal_year", "orgs", "accounts", "total")


def _active_linked(responses: DataFrame, societies: DataFrame) -> DataFrame:
    orgs = linked_orgs(responses)
    return orgs.join(societies.select(F.col("_id").alias("link")), "link", "left_semi")


def active_without_spend(responses: DataFrame, societies: DataFrame, spend: DataFrame,
                         as_of: date, recent_months: int = 3) -> DataFrame:
    """Organisations the CRM calls active whose account had no positive spend
    in as_of's month and the months just before it."""
    current, first_recent = _month(as_of), _month(as_of, -(recent_months - 1))
    orgs = _active_linked(responses, societies).where(F.col("company_status") == "ACTIF")
    pos = spend.where((F.col("totalAmount") > 0) & (F.col("yearMonth") <= current))
    per_acc = pos.groupBy(F.col("societyId").alias("link")).agg(
        F.max("yearMonth").alias("last_positive_month"))
    j = orgs.join(per_acc, "link", "left")
    return j.where(F.col("last_positive_month").isNull() | (F.col("last_positive_month") < first_recent)).select(
        "org_id", "name", F.col("link").alias("societyId"), "last_positive_month")


def contract_end_upcoming(responses: DataFrame, spend: DataFrame, as_of: date,
                          horizon_days: int = 90) -> DataFrame:
    """Organisations whose contract ends within ``horizon_days`` of as_of,
    with the linked account's trailing twelve-month spend."""
    text = F.col("cf_contract_end")
    end = F.when(text.rlike(DATE_TEXT + "$"), F.try_to_date(text, "yyyy-MM-dd"))
    orgs = linked_orgs(responses).withColumn("contract_end", end).where(
        F.col("contract_end").between(F.lit(as_of), F.lit(as_of + timedelta(days=horizon_days))))
    window = spend.where(F.col("yearMonth").between(_month(as_of, -11), _month(as_of))) \
        .groupBy(F.col("societyId").alias("link")).agg(F.sum("totalAmount").alias("s"))
    j = orgs.join(window, "link", "left")
    return j.select("org_id", "name", F.col("link").alias("societyId"), "contract_end",
                    F.datediff("contract_end", F.lit(as_of)).alias("days_left"),
                    F.coalesce("s", F.lit(0)).cast("decimal(18,2)").alias("spend_12m"))


def golive_to_first_bill(responses: DataFrame, bills: DataFrame) -> DataFrame:
    """Days from CRM go-live to the account's first qualifying bill."""
    text = F.col("cf_golive")
    golive = F.when(text.rlike(DATE_TEXT), F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd"))
    orgs = linked_orgs(responses, latest_only=False).withColumn("golive", golive) \
        .where(F.col("golive").isNotNull() & F.col("link").isNotNull())
    first = qualifying_spend_bills(bills).groupBy(F.col("key").alias("link")).agg(F.min("createdAt").alias("first_bill"))
    j = orgs.join(first, "link", "inner")
    return j.select("org_id", F.col("link").alias("societyId"), "golive", "first_bill",
                    F.datediff(utc_date("first_bill"), F.col("golive")).alias("days"))


def crm_status_history(responses: DataFrame) -> DataFrame:
    """Status changes of organisations between consecutive runs they appear in."""
    orgs = crm_organisations(responses)
    per_run = orgs.groupBy("run_at", F.col("id").alias("org_id")).agg(
        F.max_by(map_status_code("cf_status"), "fetched_at").alias("status"))
    w = Window.partitionBy("org_id").orderBy("run_at")
    marked = per_run.select("org_id", "run_at", F.lag("run_at").over(w).alias("previous_run_at"),
                            F.lag("status").over(w).alias("previous_status"), "status")
    return marked.where(F.col("previous_run_at").isNotNull()
                        & ~F.col("status").eqNullSafe(F.col("previous_status")))


def crm_fetch_audit(responses: DataFrame) -> DataFrame:
    """Validation summary of each CRM fetch run."""
    p = parse_crm_responses(responses)
    calls = p.groupBy("run_at").agg(F.count(F.lit(1)).alias("calls"),
                                    F.count_if(~F.col("accepted")).alias("refused"),
                                    F.count_if(F.col("accepted")).alias("pages"))
    orgs = crm_organisations(responses)
    unlinked = F.col("cf_society").isNull() | (F.col("cf_society") == "")
    org_stats = orgs.groupBy("run_at").agg(
        F.count(F.lit(1)).alias("org_rows"), F.count_distinct("id").alias("distinct_orgs"),
        F.count_distinct(F.when(unlinked, F.col("id"))).alias("unlinked"))
    j = calls.join(org_stats, "run_at", "left")
    zero = F.lit(0).cast("long")
    rows, distinct = F.coalesce("org_rows", zero), F.coalesce("distinct_orgs", zero)
    return j.select("run_at", "calls", "refused", "pages", rows.alias("org_rows"), distinct.alias("distinct_orgs"),
                    (rows - distinct).alias("repeated"), F.coalesce("unlinked", zero).alias("unlinked"))


def crm_churn_vs_spend(responses: DataFrame, societies: DataFrame, spend: DataFrame, as_of: date) -> DataFrame:
    """CRM churn flag against the observed inactivity alert."""
    orgs = _active_linked(responses, societies)
    alerted = inactivity_streaks(spend, as_of).select(F.col("societyId").alias("link"), F.lit(True).alias("alert"))
    j = orgs.join(alerted, "link", "left")
    inactive = F.coalesce("alert", F.lit(False))
    churn = F.coalesce(F.col("cf_churn") == "1", F.lit(False))
    state = F.when(churn == inactive, "agree").when(churn, "churn_but_active").otherwise("inactive_not_churn")
    return j.select("org_id", F.col("link").alias("societyId"), F.col("cf_churn").alias("crm_churn"),
                    inactive.alias("inactive"), state.alias("state"))


def _alerts_sql(monthly_spend_sql: str, as_of: str) -> str:
    from billscope.plans.consumption import inactivity_alerts_sql
    return inactivity_alerts_sql(monthly_spend_sql, as_of)


def crm_links_sql(monthly_spend_sql: str, as_of: str = "2026-06-15") -> dict[str, str]:
    """DuckDB statements of the CRM link reports, used by the tests."""
    status = """CASE WHEN cf_status IN ('763', '755', '746') THEN 'ACTIF'
       WHEN cf_status IN ('747', '748', '751') THEN 'INACTIF'
       WHEN cf_status IN ('749', '750') THEN 'TEST' ELSE cf_status END"""
    raw = """raw AS (
  SELECT response_id, run_at, fetched_at, org
  FROM (SELECT response_id, run_at, fetched_at,
          unnest(CAST(json_extract(body, '$.data') AS JSON[])) AS org
        FROM crm_responses WHERE status_code = 200 AND json_extract(body, '$.success') = 'true'
          AND json_type(json_extract(body, '$.data')) = 'ARRAY')),
c AS (SELECT response_id, run_at, fetched_at, CAST(json_extract_string(org, '$.id') AS BIGINT) AS org_id,
        json_extract_string(org, '$.name') AS name, json_extract_string(org, '$.cf_society') AS cf_society,
        json_extract_string(org, '$.cf_status') AS cf_status, json_extract_string(org, '$.cf_golive') AS cf_golive,
        json_extract_string(org, '$.cf_contract_end') AS cf_contract_end,
        json_extract_string(org, '$.cf_churn') AS cf_churn,
        json_extract_string(org, '$.cf_manager.name') AS manager_name,
        json_extract_string(org, '$.update_time') AS update_time FROM raw),"""
    org = raw + f"""
ranked AS (SELECT *, row_number() OVER (PARTITION BY org_id ORDER BY update_time IS NOT NULL DESC, update_time DESC,
             run_at DESC, fetched_at DESC) AS rn,
             min(run_at) OVER (PARTITION BY org_id) AS first_seen, max(run_at) OVER (PARTITION BY org_id) AS last_seen
           FROM c),
org AS (SELECT org_id, name, cf_society, {status} AS company_status, cf_golive, cf_contract_end, cf_churn,
          manager_name, update_time, first_seen, last_seen,
          coalesce(last_seen = (SELECT max(run_at) FROM c), false) AS in_latest_run
        FROM ranked WHERE rn = 1),
lo AS (SELECT *, CASE WHEN regexp_full_match(cf_society, '[0-9a-fA-F]{{24}}') THEN lower(cf_society) END AS link
       FROM org WHERE in_latest_run)"""
    ms = f"ms AS ({monthly_spend_sql}),"
    return {
        "crm_org_latest": f"WITH {org} SELECT * FROM org",
        "crm_reconciliation": f"""WITH {org},
links AS (SELECT link AS societyId, count(*) AS orgs FROM lo WHERE link IS NOT NULL GROUP BY link)
SELECT coalesce(s._id, l.societyId) AS societyId, s._id IS NOT NULL AS in_accounts, coalesce(l.orgs, 0) AS orgs,
  CASE WHEN s._id IS NULL THEN 'unknown_account' WHEN coalesce(l.orgs, 0) = 0 THEN 'no_org'
       WHEN l.orgs = 1 THEN 'one_org' ELSE 'many_orgs' END AS state
FROM societies s FULL OUTER JOIN links l ON l.societyId = s._id""",
        "crm_status_history": f"""WITH {raw}
per_run AS (SELECT org_id, run_at, status FROM (
  SELECT org_id, run_at, {status} AS status,
    row_number() OVER (PARTITION BY org_id, run_at ORDER BY fetched_at DESC) AS rn FROM c) WHERE rn = 1),
h AS (SELECT *, lag(run_at) OVER (PARTITION BY org_id ORDER BY run_at) AS previous_run_at,
        lag(status) OVER (PARTITION BY org_id ORDER BY run_at) AS previous_status FROM per_run)
SELECT org_id, run_at, previous_run_at, previous_status, status FROM h
WHERE previous_run_at IS NOT NULL AND status IS DISTINCT FROM previous_status""",
        "crm_fetch_audit": f"""WITH {raw}
r AS (SELECT run_at, count(*) AS calls,
        count(*) FILTER (WHERE NOT (status_code = 200 AND coalesce(json_extract(body, '$.success') = 'true', false))) AS refused
      FROM crm_responses GROUP BY run_at),
o AS (SELECT run_at, count(*) AS org_rows, count(DISTINCT org_id) AS distinct_orgs,
        count(DISTINCT org_id) FILTER (WHERE cf_society IS NULL OR cf_society = '') AS unlinked FROM c GROUP BY run_at)
SELECT r.run_at, calls, refused, calls - refused AS pages, coalesce(org_rows, 0) AS org_rows,
  coalesce(distinct_orgs, 0) AS distinct_orgs, coalesce(org_rows, 0) - coalesce(distinct_orgs, 0) AS repeated,
  coalesce(unlinked, 0) AS unlinked
FROM r LEFT JOIN o USING (run_at)""",
        "active_without_spend": f"""WITH {ms} {org}
SELECT lo.org_id, lo.name, lo.link AS societyId,
  (SELECT max(yearMonth) FROM ms WHERE ms.societyId = lo.link AND totalAmount > 0
     AND yearMonth <= strftime(DATE '{as_of}', '%Y-%m')) AS last_positive_month
FROM lo WHERE company_status = 'ACTIF' AND link IN (SELECT _id FROM societies)
  AND NOT EXISTS (SELECT 1 FROM ms WHERE ms.societyId = lo.link AND totalAmount > 0
    AND yearMonth BETWEEN strftime(DATE '{as_of}' - INTERVAL 2 MONTH, '%Y-%m') AND strftime(DATE '{as_of}', '%Y-%m'))""",
        "contract_end_upcoming": f"""WITH {ms} {org},
e AS (SELECT *, CASE WHEN regexp_full_match(cf_contract_end, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                     THEN try_cast(cf_contract_end AS DATE) END AS contract_end FROM lo)
SELECT org_id, name, link AS societyId, contract_end, CAST(contract_end - DATE '{as_of}' AS INTEGER) AS days_left,
  CAST(coalesce((SELECT sum(totalAmount) FROM ms WHERE ms.societyId = e.link
     AND yearMonth BETWEEN strftime(DATE '{as_of}' - INTERVAL 11 MONTH, '%Y-%m') AND strftime(DATE '{as_of}', '%Y-%m')), 0)
     AS DECIMAL(18,2)) AS spend_12m
FROM e WHERE contract_end BETWEEN DATE '{as_of}' AND DATE '{as_of}' + INTERVAL 90 DAY""",
        "golive_to_first_bill": f"""WITH {org},
g AS (SELECT org_id, CASE WHEN regexp_full_match(cf_society, '[0-9a-fA-F]{{24}}') THEN lower(cf_society) END AS link,
        CASE WHEN regexp_matches(cf_golive, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_cast(substr(cf_golive, 1, 10) AS DATE) END AS golive
      FROM org),
cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY _id ORDER BY updatedAt DESC) AS rn FROM bills) WHERE rn = 1),
fb AS (SELECT lower(societyId) AS link, min(createdAt) AS first_bill FROM cur
       WHERE type = 'resume' AND createdAt > TIMESTAMPTZ '2022-10-01 00:00:00+00'
         AND regexp_full_match(societyId, '[0-9a-fA-F]{{24}}') GROUP BY 1)
SELECT org_id, g.link AS societyId, golive, first_bill,
  CAST(CAST(timezone('UTC', first_bill) AS DATE) - golive AS INTEGER) AS days
FROM g JOIN fb USING (link) WHERE golive IS NOT NULL""",
        "crm_churn_vs_spend": f"""WITH {ms} {org},
alerts AS ({_alerts_sql(monthly_spend_sql, as_of)})
SELECT org_id, link AS societyId, cf_churn AS crm_churn, link IN (SELECT societyId FROM alerts) AS inactive,
  CASE WHEN coalesce(cf_churn = '1', false) = (link IN (SELECT societyId FROM alerts)) THEN 'agree'
       WHEN cf_churn = '1' THEN 'churn_but_active' ELSE 'inactive_not_churn' END AS state
FROM lo WHERE link IN (SELECT _id FROM societies)""",
        "manager_portfolio_spend": f"""WITH {ms} {org},
fy AS (SELECT societyId, CASE WHEN month >= 10 THEN printf('%d-%d', year, year + 1) ELSE printf('%d-%d', year - 1, year) END AS fiscal_year,
         sum(totalAmount) AS total FROM ms GROUP BY ALL),
mo AS (SELECT manager_name, count(*) AS orgs FROM lo GROUP BY manager_name),
ml AS (SELECT DISTINCT manager_name, link FROM lo WHERE link IS NOT NULL)
SELECT ml.manager_name, fy.fiscal_year, mo.orgs, count(*) AS accounts, CAST(sum(fy.total) AS DECIMAL(18,2)) AS total
FROM ml JOIN fy ON fy.societyId = ml.link JOIN mo ON mo.manager_name IS NOT DISTINCT FROM ml.manager_name
GROUP BY ml.manager_name, fy.fiscal_year, mo.orgs""",
    }
