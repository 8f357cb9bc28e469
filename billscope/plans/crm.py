"""CRM organisations from landed API responses."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, functions as F

from billscope.functions import map_status_code
from billscope.operators.versions import latest_versions
from billscope.sources.crm import crm_organisations, parse_crm_responses


def parse_utc_time(c) -> F.Column:
    """``YYYY-MM-DD HH:MM:SS`` text read as a UTC instant; null if malformed."""
    return F.try_to_timestamp(F.concat(c, F.lit(" +00:00")), F.lit("yyyy-MM-dd HH:mm:ss XXX"))


def crm_pages(responses: DataFrame) -> DataFrame:
    """One typed row per organisation copy of every accepted response."""
    orgs = crm_organisations(responses)
    return orgs.select(
        "response_id", "run_at", "fetched_at",
        F.col("id").alias("org_id"), "name", "cf_society", "cf_status", "cf_golive",
        "cf_signature", "cf_awarded", "cf_churn", "cf_contract_end",
        F.col("cf_manager.id").alias("manager_id"),
        F.col("cf_manager.name").alias("manager_name"),
        parse_utc_time(F.col("add_time")).alias("add_time"),
        parse_utc_time(F.col("update_time")).alias("update_time"),
    )


def crm_response_audit(responses: DataFrame) -> DataFrame:
    """Per fetch run: calls, refused calls and bodies that do not parse."""
    p = parse_crm_responses(responses)
    return p.groupBy("run_at").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_if(~F.col("accepted") & ~F.col("parse_failed")).alias("refused"),
        F.count_if(F.col("parse_failed")).alias("unparsable"),
    )


def latest_run(responses: DataFrame) -> F.Column:
    """Scalar subquery: the most recent fetch run."""
    return responses.select(F.max("run_at")).scalar()


def run_organisations(responses: DataFrame, run: datetime | None = None) -> DataFrame:
    """Organisations of one fetch run (default the latest), each once: the copy
    from the response fetched last."""
    run_col = F.lit(run) if run is not None else latest_run(responses)
    orgs = crm_organisations(responses.where(F.col("run_at") == run_col))
    return latest_versions(orgs.drop("response_id", "run_at"), "id", "fetched_at")


def crm_portfolio(responses: DataFrame, run: datetime | None = None) -> DataFrame:
    """CRM status, go-live, contract fields and account manager of each
    organisation of one fetch run, all as text."""
    orgs = run_organisations(responses, run)
    return orgs.select(
        F.col("name").alias("societyName"),
        F.col("cf_society").alias("societyId"),
        map_status_code("cf_status").alias("company_status"),
        F.substring("cf_golive", 1, 10).alias("company_golive"),
        F.col("cf_signature").alias("signature"),
        F.col("cf_contract_end").alias("fin_contrat"),
        F.col("cf_awarded").alias("awarde"),
        F.col("cf_manager.name").alias("account"),
        F.col("cf_churn").alias("churn"),
    )


#: DuckDB statement of the flattened CRM pages, used by the tests.
CRM_PAGES_SQL = """
WITH r AS (
  SELECT * FROM crm_responses
  WHERE status_code = 200 AND json_extract(body, '$.success') = 'true'
), o AS (
  SELECT response_id, run_at, fetched_at, unnest(CAST(json_extract(body, '$.data') AS JSON[])) AS org
  FROM r WHERE json_type(json_extract(body, '$.data')) = 'ARRAY'
)
SELECT response_id, run_at, fetched_at,
  CAST(json_extract_string(org, '$.id') AS BIGINT) AS org_id,
  json_extract_string(org, '$.name') AS name,
  json_extract_string(org, '$.cf_society') AS cf_society,
  json_extract_string(org, '$.cf_status') AS cf_status,
  json_extract_string(org, '$.cf_golive') AS cf_golive,
  json_extract_string(org, '$.cf_signature') AS cf_signature,
  json_extract_string(org, '$.cf_awarded') AS cf_awarded,
  json_extract_string(org, '$.cf_churn') AS cf_churn,
  json_extract_string(org, '$.cf_contract_end') AS cf_contract_end,
  CAST(json_extract_string(org, '$.cf_manager.id') AS BIGINT) AS manager_id,
  json_extract_string(org, '$.cf_manager.name') AS manager_name,
  CAST(json_extract_string(org, '$.add_time') || '+00' AS TIMESTAMPTZ) AS add_time,
  CAST(json_extract_string(org, '$.update_time') || '+00' AS TIMESTAMPTZ) AS update_time
FROM o
"""

#: DuckDB statement of the CRM portfolio of the latest run.
CRM_PORTFOLIO_SQL = f"""
WITH p AS ({CRM_PAGES_SQL}),
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY org_id ORDER BY fetched_at DESC) AS rn
    FROM p WHERE run_at = (SELECT max(run_at) FROM crm_responses)
  ) WHERE rn = 1
)
SELECT name AS societyName, cf_society AS societyId,
  CASE WHEN cf_status IN ('763', '755', '746') THEN 'ACTIF'
       WHEN cf_status IN ('747', '748', '751') THEN 'INACTIF'
       WHEN cf_status IN ('749', '750') THEN 'TEST' ELSE cf_status END AS company_status,
  substr(cf_golive, 1, 10) AS company_golive, cf_signature AS signature,
  cf_contract_end AS fin_contrat, cf_awarded AS awarde, manager_name AS account, cf_churn AS churn
FROM latest
"""


def _org_fields() -> list[F.Column]:
    return [
        F.col("name"), F.col("cf_society"), map_status_code("cf_status").alias("company_status"),
        F.col("cf_golive"), F.col("cf_contract_end"), F.col("cf_churn"),
        F.col("cf_manager.name").alias("manager_name"), F.col("update_time"),
    ]


def org_copies(responses: DataFrame) -> DataFrame:
    """Organisation copies of accepted responses with the fields the
    organisation table keeps and the ordering that picks the current copy:
    greatest update_time (as text, null lowest), then run_at, then
    fetched_at."""
    orgs = crm_organisations(responses)
    return orgs.select(
        F.col("id").alias("org_id"), *_org_fields(), "run_at", "fetched_at",
        F.struct(F.col("update_time").isNotNull().alias("has_update"), F.col("update_time"),
                 F.col("run_at"), F.col("fetched_at")).alias("rank"))


def merge_org_copies(copies: DataFrame) -> DataFrame:
    """One row per org_id: the current copy's fields, first and last sighting.
    Works on raw copies and on stored rows alike (it is associative)."""
    fields = ["name", "cf_society", "company_status", "cf_golive", "cf_contract_end",
              "cf_churn", "manager_name", "update_time"]
    best = F.max_by(F.struct(*fields, "rank"), "rank")
    return copies.groupBy("org_id").agg(
        best.alias("best"), F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    ).select("org_id", *[F.col(f"best.{c}").alias(c) for c in fields],
             F.col("best.rank").alias("rank"), "first_seen", "last_seen")


def latest_successful_run(responses: DataFrame) -> F.Column:
    """Scalar subquery: greatest run_at of any accepted response."""
    return parse_crm_responses(responses).where("accepted").select(F.max("run_at")).scalar()


def crm_org_latest(responses: DataFrame) -> DataFrame:
    """Current state of every CRM organisation across all fetch runs."""
    copies = org_copies(responses).withColumns({"first_seen": F.col("run_at"), "last_seen": F.col("run_at")})
    merged = merge_org_copies(copies)
    return org_table(merged, latest_successful_run(responses))


def org_table(merged: DataFrame, latest_run_at) -> DataFrame:
    return merged.select(
        "org_id", "name", "cf_society", "company_status", "cf_golive", "cf_contract_end",
        "cf_churn", "manager_name", "update_time", "first_seen", "last_seen",
        F.coalesce(F.col("last_seen") == latest_run_at, F.lit(False)).alias("in_latest_run"))


#: DuckDB statement of what merging each fetch run changes: the organisations as of
#: every run, compared with those as of the run before.
CRM_ORG_MERGE_SQL = f"""
WITH p AS ({CRM_PAGES_SQL}),
runs AS (SELECT DISTINCT run_at AS t FROM crm_responses WHERE status_code = 200 AND json_extract(body, '$.success') = 'true'),
n AS (SELECT t, lag(t) OVER (ORDER BY t) AS before FROM runs),
st AS (SELECT t, org_id, max(run_at) OVER (PARTITION BY t, org_id) = t AS seen,
    row(name, cf_society, CASE WHEN cf_status IN ('763', '755', '746') THEN 'ACTIF' WHEN cf_status IN ('747', '748', '751') THEN 'INACTIF'
      WHEN cf_status IN ('749', '750') THEN 'TEST' ELSE cf_status END, cf_golive, cf_contract_end, cf_churn, manager_name, update_time) AS f
  FROM runs JOIN p ON run_at <= t
  QUALIFY row_number() OVER (PARTITION BY t, org_id ORDER BY update_time DESC NULLS LAST, run_at DESC, fetched_at DESC) = 1)
SELECT a.t AS run_at, count(*) FILTER (WHERE b.t IS NULL) AS added,
  count(*) FILTER (WHERE b.t IS NOT NULL AND a.seen AND a.f IS DISTINCT FROM b.f) AS changed,
  count(*) FILTER (WHERE b.t IS NOT NULL AND a.seen AND a.f IS NOT DISTINCT FROM b.f) AS unchanged,
  count(*) FILTER (WHERE NOT a.seen) AS absent, count(*) AS stored
FROM st a JOIN n ON n.t = a.t LEFT JOIN st b ON b.t = n.before AND b.org_id IS NOT DISTINCT FROM a.org_id GROUP BY a.t"""
