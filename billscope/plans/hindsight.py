"""What was known at earlier times: spend at each CRM run and each month end.

A bill version counts from its landing until a later version lands.  So a table of
what every landing changed gives the spend known at any number of times from one
reading of the bills, without computing each time's spend anew.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import Column, DataFrame, functions as F

from billscope.functions import map_status_code, object_id_key, utc_month
from billscope.operators.versions import version_intervals
from billscope.plans.bills import SPEND_CUTOFF, SUMMARY_BILL_TYPE
from billscope.plans.crm import CRM_PAGES_SQL
from billscope.plans.history import month_index, month_text
from billscope.sinks.tables import store_table
from billscope.sources.crm import crm_organisations, parse_crm_responses


def spend_changes(bills: DataFrame, societies: DataFrame, times: Sequence[datetime]) -> DataFrame:
    """How the monthly spend known at each of ``times`` (ascending) differs from that
    at the time before: ``key``, ``yearMonth``, ``step`` (place in ``times``),
    ``amount`` and ``bills``, the change in qualifying bills.  Changes after the last
    time have ``len(times)`` as their step."""
    versions = version_intervals(bills.select("_id", "updatedAt", "landedAt", "type", "societyId", "createdAt", "price.amount"),
                                 "_id", "updatedAt", "landedAt")
    key = object_id_key("societyId")
    counted = versions.where((F.col("type") == SUMMARY_BILL_TYPE) & (F.col("createdAt") > F.lit(SPEND_CUTOFF)) & key.isNotNull())

    def step(time: Column) -> Column:
        return F.size(F.filter(F.array(*map(F.lit, times)), lambda t: t < time)) if times else F.lit(0)

    def change(time: str, sign: int) -> Column:
        return F.when(F.col(time).isNotNull(), F.struct(step(F.col(time)).alias("step"), (F.coalesce("amount", F.lit(0)) * sign).alias("amount"),
                                                        F.lit(sign).alias("bills")))

    both = F.array(change("since", 1), change("until", -1))
    return counted.select(key.alias("key"), utc_month("createdAt").alias("yearMonth"), F.inline(F.array_compact(both))) \
        .groupBy("key", "yearMonth", "step").agg(F.sum("amount").alias("amount"), F.sum("bills").alias("bills")) \
        .join(societies.select(F.col("_id").alias("key")), "key", "left_semi")


def known_spend(changes: DataFrame, times: int) -> DataFrame:
    """Monthly spend as known at each step: ``step``, ``societyId``, ``yearMonth`` and
    ``totalAmount``."""
    return changes.where(F.col("step") < times).withColumn("step", F.explode(F.sequence("step", F.lit(times - 1)))) \
        .groupBy("step", F.col("key").alias("societyId"), "yearMonth") \
        .agg(F.sum("amount").cast("decimal(18,2)").alias("totalAmount"), F.sum("bills").alias("bills")).where("bills > 0").drop("bills")


def fetch_runs(responses: DataFrame) -> list[datetime]:
    """Times of the fetch runs with an accepted response, oldest first."""
    rows = parse_crm_responses(responses).where("accepted").select(F.unix_micros("run_at").alias("t")).distinct().orderBy("t").collect()
    return [datetime.fromtimestamp(r.t // 1_000_000, timezone.utc).replace(microsecond=r.t % 1_000_000) for r in rows]


def churn_observations(bills: DataFrame, societies: DataFrame, responses: DataFrame) -> DataFrame:
    """For each CRM fetch run but the last, what was known then of every organisation
    linked to an account, and ``churned_next``: whether the next run called it churned
    (null if it lacks the organisation).

    ``spend_12m``, ``active_12m`` and ``last_active`` describe the account's spend in
    the months before the run's, from bills landed by then."""
    runs = fetch_runs(responses)
    step = F.array_position(F.array(*map(F.lit, runs)), F.col("run_at")) - 1 if runs else F.lit(0)
    state = F.struct("cf_society", map_status_code("cf_status").alias("company_status"),
                     F.coalesce(F.col("cf_churn") == "1", F.lit(False)).alias("churned"))
    orgs = crm_organisations(responses).groupBy("run_at", F.col("id").alias("org_id")) \
        .agg(F.max_by(state, F.struct("fetched_at", "response_id")).alias("s")) \
        .select("run_at", step.cast("int").alias("step"), "org_id", object_id_key("s.cf_society").alias("societyId"), "s.company_status", "s.churned")
    after = orgs.select((F.col("step") - 1).alias("step"), "org_id", F.col("churned").alias("churned_next"))
    linked = orgs.where(F.col("step") < len(runs) - 1).join(societies.select(F.col("_id").alias("societyId")), "societyId", "left_semi")

    months = [t.year * 12 + t.month - 1 for t in runs]
    age = F.get(F.array(*map(F.lit, months)), F.col("step")) - month_index("yearMonth") if runs else F.lit(0)
    spend = known_spend(spend_changes(bills, societies, runs), len(runs)).withColumn("age", age).where("age > 0")
    year, active = F.col("age") <= 12, F.col("totalAmount") > 0
    history = spend.groupBy("step", "societyId").agg(
        F.sum(F.when(year, F.col("totalAmount"))).alias("spend_12m"), F.count_if(year & active).alias("active_12m"),
        F.max(F.when(active, F.col("yearMonth"))).alias("last_active"))
    return linked.join(history, ["step", "societyId"], "left") \
        .join(after, (linked["step"] == after["step"]) & linked["org_id"].eqNullSafe(after["org_id"]), "left").select(
        "run_at", linked["org_id"], "societyId", "company_status", "churned",
        F.coalesce("spend_12m", F.lit(0)).cast("decimal(18,2)").alias("spend_12m"),
        F.coalesce("active_12m", F.lit(0)).cast("long").alias("active_12m"), "last_active", "churned_next")


def spend_completeness(bills: DataFrame, societies: DataFrame) -> DataFrame:
    """How much of each month's spend was known at its own end (``age`` 0) and at every
    later month end: ``known`` at ``close``, ``final`` over all bills, and their
    ``share`` (null if ``final`` is 0)."""
    first, last = bills.agg(F.min(utc_month("landedAt")), F.max(utc_month("landedAt"))).first()
    if first is None:
        first = last = "1970-01"

    def number(month: str) -> int:
        return int(month[:4]) * 12 + int(month[5:7]) - 1

    ends = [datetime(m // 12, m % 12 + 1, 1, tzinfo=timezone.utc) for m in range(number(first), number(last) + 1)]
    changes = spend_changes(bills, societies, ends)
    changes = store_table(changes.groupBy("yearMonth", "step").agg(F.sum("amount").alias("amount"), F.sum("bills").alias("bills")), "changes")
    # One row per month and step from here on.
    final = changes.groupBy("yearMonth").agg(F.sum("amount").alias("final"), F.sum("bills").alias("bills")).where("bills > 0")
    span = final.agg(F.min(month_index("yearMonth")).alias("low"), F.max(month_index("yearMonth")).alias("high")).where("low is not null")
    at = span.select(F.explode(F.sequence("low", "high")).alias("m")) \
        .withColumn("c", F.explode(F.when(F.col("m") < number(last), F.sequence(F.col("m") + 1, F.lit(number(last))))))
    known = changes.withColumn("c", F.col("step") + number(first)).select(month_index("yearMonth").alias("m"), F.col("c").alias("from"), "amount")
    grid = at.join(known, (at["m"] == known["m"]) & (known["from"] <= at["c"]), "left").groupBy(at["m"], "c") \
        .agg(F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(18,2)").alias("known")).withColumn("yearMonth", month_text(F.col("m")))
    total = F.coalesce("final", F.lit(0)).cast("decimal(18,2)")
    close = F.to_timestamp(F.concat(month_text(F.col("c")), F.lit("-01 00:00:00Z")))
    return grid.join(final, "yearMonth", "left").select(
        "yearMonth", (F.col("c") - F.col("m") - 1).cast("int").alias("age"), close.alias("close"), "known", total.alias("final"),
        F.when(total != 0, F.col("known").cast("double") / total.cast("double")).alias("share"))


def _scored(known: DataFrame, learnt: DataFrame, columns: list[str]) -> DataFrame:
    """``known`` with ``score``, from a logistic regression on ``learnt``."""
    assembler = VectorAssembler(inputCols=columns, outputCol="raw")
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True).fit(assembler.transform(learnt))
    model = LogisticRegression(labelCol="y", maxIter=50, regParam=0.01).fit(scaler.transform(assembler.transform(learnt)))
    margin = F.lit(float(model.intercept))
    for name, w, mean, std in zip(columns, model.coefficients.toArray(), scaler.mean.toArray(), scaler.std.toArray()):
        if std > 0:
            margin = margin + F.lit(float(w)) * (F.col(name) - F.lit(float(mean))) / F.lit(float(std))
    return known.withColumn("score", F.lit(1.0) / (F.lit(1.0) + F.exp(-margin)))


def churn_scores(observations: DataFrame) -> DataFrame:
    """Organisations that had not churned yet, run by run, with the ``score`` that a
    churn model gave them, ``base``, the share that had churned before, and ``y``, what
    happened.  Each run's model learns from earlier runs' rows only."""
    since = F.when(F.col("last_active").isNull(), 24).otherwise(F.least(F.lit(24), month_index(utc_month("run_at")) - month_index("last_active")))
    rows = store_table(observations.where("not churned and churned_next is not null").select(
        "run_at", "org_id", "societyId", F.col("churned_next").cast("double").alias("y"),
        F.log1p(F.greatest(F.col("spend_12m").cast("double"), F.lit(0.0))).alias("log_spend"),
        (F.col("active_12m") / 12).alias("active_share"), since.cast("double").alias("silent_months"),
        (F.coalesce("company_status", F.lit("")) == "ACTIF").cast("double").alias("active_status")), "observations")
    runs = [r.run_at for r in rows.select("run_at").distinct().orderBy("run_at").collect()]
    scored = []
    for run in runs[1:]:
        earlier = rows.where(F.col("run_at") < F.lit(run))
        base = earlier.agg(F.avg("y")).first()[0]
        scored.append(_scored(rows.where(F.col("run_at") == F.lit(run)), earlier,
                              ["log_spend", "active_share", "silent_months", "active_status"]).withColumn("base", F.lit(base)))
    out = rows.limit(0).withColumns({"score": F.lit(0.0), "base": F.lit(0.0)})
    for part in scored:
        out = out.unionByName(part)
    return out


def churn_score_accuracy(scores: DataFrame) -> DataFrame:
    """Per run of :func:`churn_scores`, how far scores were off (mean square), the same
    for a score that knows only earlier runs' share, and the share of pairs put in the
    right order."""
    scores = store_table(scores, "scores")
    per_run = scores.groupBy("run_at").agg(
        F.count(F.lit(1)).alias("observations"), F.sum("y").cast("long").alias("churned"),
        F.avg((F.col("score") - F.col("y")) ** 2).alias("error"), F.avg((F.col("base") - F.col("y")) ** 2).alias("baseline_error"))
    order = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="y", numBins=0)
    auc = [(r.run_at, order.evaluate(scores.where(F.col("run_at") == F.lit(r.run_at))) if 0 < r.churned < r.observations else None)
           for r in per_run.collect()]
    return per_run.join(scores.sparkSession.createDataFrame(auc, "run_at timestamp, auc double"), "run_at")


def _spend_at(times: str) -> str:
    """DuckDB tables: ``times`` (column ``t``) and ``s``, the monthly spend computed at
    each from the bills landed by then."""
    return f"""times AS ({times}),
v AS (SELECT t, b.*, row_number() OVER (PARTITION BY t, _id ORDER BY updatedAt DESC) AS rn FROM times JOIN bills b ON landedAt <= t),
s AS (SELECT t, lower(societyId) AS societyId, strftime(timezone('UTC', createdAt), '%Y-%m') AS yearMonth, coalesce(sum(price.amount), 0) AS amount
  FROM v WHERE rn = 1 AND type = 'resume' AND createdAt > TIMESTAMPTZ '2022-10-01 00:00:00+00'
    AND regexp_full_match(societyId, '[0-9a-fA-F]{{24}}') AND lower(societyId) IN (SELECT _id FROM societies) GROUP BY ALL)"""


CHURN_OBSERVATIONS_SQL = f"""
WITH p AS ({CRM_PAGES_SQL}),
{_spend_at("SELECT DISTINCT run_at AS t FROM crm_responses WHERE status_code = 200 AND json_extract(body, '$.success') = 'true'")},
o AS (SELECT run_at, org_id, CASE WHEN regexp_full_match(cf_society, '[0-9a-fA-F]{{24}}') THEN lower(cf_society) END AS societyId,
    CASE WHEN cf_status IN ('763', '755', '746') THEN 'ACTIF' WHEN cf_status IN ('747', '748', '751') THEN 'INACTIF'
         WHEN cf_status IN ('749', '750') THEN 'TEST' ELSE cf_status END AS company_status, coalesce(cf_churn = '1', false) AS churned
  FROM p QUALIFY row_number() OVER (PARTITION BY run_at, org_id ORDER BY fetched_at DESC, response_id DESC) = 1),
n AS (SELECT t, lead(t) OVER (ORDER BY t) AS t2 FROM times),
h AS (SELECT t, societyId, sum(amount) FILTER (WHERE recent) AS spend_12m, count(*) FILTER (WHERE recent AND amount > 0) AS active_12m,
    max(yearMonth) FILTER (WHERE amount > 0) AS last_active
  FROM (SELECT *, yearMonth >= strftime(timezone('UTC', t) - INTERVAL 12 MONTH, '%Y-%m') AS recent FROM s
        WHERE yearMonth < strftime(timezone('UTC', t), '%Y-%m')) GROUP BY t, societyId)
SELECT o.run_at, o.org_id, o.societyId, o.company_status, o.churned, CAST(coalesce(spend_12m, 0) AS DECIMAL(18,2)) AS spend_12m,
  coalesce(active_12m, 0) AS active_12m, last_active, o2.churned AS churned_next
FROM o JOIN n ON n.t = o.run_at AND t2 IS NOT NULL LEFT JOIN o o2 ON o2.run_at = t2 AND o2.org_id IS NOT DISTINCT FROM o.org_id
  LEFT JOIN h ON h.t = o.run_at AND h.societyId = o.societyId
WHERE o.societyId IN (SELECT _id FROM societies)"""


def spend_completeness_sql(monthly_spend_sql: str) -> str:
    """DuckDB statement of :func:`spend_completeness`."""
    return f"""
WITH ms AS ({monthly_spend_sql}), last AS (SELECT max(landedAt) AS t FROM bills),
m AS (SELECT unnest(generate_series(min(CAST(yearMonth || '-01' AS TIMESTAMP)), max(CAST(yearMonth || '-01' AS TIMESTAMP)), INTERVAL 1 MONTH)) AS m FROM ms),
g AS (SELECT strftime(m, '%Y-%m') AS yearMonth, unnest(range(0, 600)) AS age, m FROM m),
c AS (SELECT yearMonth, age, timezone('UTC', m + to_months(CAST(age + 1 AS INTEGER))) AS close FROM g),
k AS (SELECT * FROM c WHERE close <= (SELECT t FROM last)),
{_spend_at("SELECT DISTINCT close AS t FROM k")},
known AS (SELECT t, yearMonth, sum(amount) AS amount FROM s GROUP BY ALL), f AS (SELECT yearMonth, sum(totalAmount) AS amount FROM ms GROUP BY 1)
SELECT k.yearMonth, CAST(age AS INTEGER) AS age, close, CAST(coalesce(known.amount, 0) AS DECIMAL(18,2)) AS known,
  CAST(coalesce(f.amount, 0) AS DECIMAL(18,2)) AS final,
  CASE WHEN coalesce(f.amount, 0) <> 0 THEN CAST(coalesce(known.amount, 0) AS DOUBLE) / CAST(f.amount AS DOUBLE) END AS share
FROM k LEFT JOIN known ON t = close AND known.yearMonth = k.yearMonth LEFT JOIN f ON f.yearMonth = k.yearMonth"""
