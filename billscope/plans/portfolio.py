"""Portfolio views of monthly spend: activity, cohorts, roll-ups, plans,
concentration and quantiles."""

from __future__ import annotations

from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, functions as F

from billscope.plans.history import month_index, month_text


def _calendar(spend: DataFrame) -> DataFrame:
    """Every month index from the smallest to the greatest yearMonth (a
    one-row aggregate exploded into the calendar)."""
    return spend.agg(F.min(month_index("yearMonth")).alias("lo"), F.max(month_index("yearMonth")).alias("hi")) \
        .select(F.explode(F.sequence("lo", "hi")).alias("m"))


def monthly_active_accounts(spend: DataFrame) -> DataFrame:
    """Per month: active accounts (positive spend), split into new, retained
    and reactivated, and those lost since the previous month."""
    active = spend.where(F.col("totalAmount") > 0).select("societyId", month_index("yearMonth").alias("m"))
    w = Window.partitionBy("societyId").orderBy("m")
    marked = active.select(
        "m", (F.lag("m").over(w).isNull()).alias("is_new"),
        (F.lag("m").over(w) == F.col("m") - 1).alias("is_retained"),
        F.lead("m").over(w).alias("next_m"))
    per_month = marked.groupBy("m").agg(
        F.count(F.lit(1)).alias("active"), F.count_if("is_new").alias("new"),
        F.count_if(F.coalesce("is_retained", F.lit(False))).alias("retained"))
    churn = marked.where(F.col("next_m").isNull() | (F.col("next_m") != F.col("m") + 1)) \
        .groupBy((F.col("m") + 1).alias("m")).agg(F.count(F.lit(1)).alias("churned"))
    out = _calendar(spend).join(per_month, "m", "left").join(churn, "m", "left")
    zero = F.lit(0).cast("long")
    a, n, r = (F.coalesce(F.col(c), zero) for c in ("active", "new", "retained"))
    return out.select(month_text(F.col("m")).alias("yearMonth"), a.alias("active"), n.alias("new"),
                      r.alias("retained"), (a - n - r).alias("reactivated"),
                      F.coalesce("churned", zero).alias("churned"))


def spend_cohorts(spend: DataFrame) -> DataFrame:
    """Retention and spend of cohorts of accounts by first positive month."""
    rows = spend.select("societyId", month_index("yearMonth").alias("m"), "totalAmount")
    w = Window.partitionBy("societyId")
    with_cohort = rows.withColumn("c", F.min(F.when(F.col("totalAmount") > 0, F.col("m"))).over(w)) \
        .where(F.col("c").isNotNull())
    sizes = with_cohort.groupBy("c").agg(F.count_distinct("societyId").alias("cohort_size"))
    cells = with_cohort.where(F.col("m") >= F.col("c")).groupBy("c", (F.col("m") - F.col("c")).alias("k")).agg(
        F.count_if(F.col("totalAmount") > 0).alias("accounts"),
        F.sum("totalAmount").cast("decimal(18,2)").alias("total"))
    top = spend.select(F.max(month_index("yearMonth"))).scalar()
    grid = sizes.select("c", "cohort_size", F.explode(F.sequence(F.lit(0), top - F.col("c"))).alias("k"))
    out = grid.join(cells, ["c", "k"], "left")
    return out.select(month_text(F.col("c")).alias("cohort"), F.col("k").cast("int").alias("months_since"),
                      "cohort_size", F.coalesce("accounts", F.lit(0).cast("long")).alias("accounts"),
                      F.coalesce("total", F.lit(0).cast("decimal(18,2)")).alias("total"))


def spend_rollup(spend: DataFrame, societies: DataFrame) -> DataFrame:
    """Monthly spend by account status with month subtotals and a grand
    total (one ROLLUP: a single aggregate over expanded rows)."""
    rows = spend.join(societies.select(F.col("_id").alias("societyId"), "status"), "societyId", "left")
    r = rows.rollup("yearMonth", "status").agg(
        F.sum("totalAmount").cast("decimal(18,2)").alias("total"),
        F.count_distinct("societyId").alias("accounts"),
        F.grouping_id().alias("g"))
    level = F.when(F.col("g") == 0, "detail").when(F.col("g") == 1, "month").otherwise("all")
    return r.select(level.alias("level"), "yearMonth", "status", "total", "accounts")


def first_plan(societies: DataFrame) -> DataFrame:
    """Each account's plan: the first non-null subscription name."""
    return societies.select(F.col("_id").alias("societyId"),
                            F.get(F.array_compact(F.col("settings.subscriptions.name")), 0).alias("plan"))


def spend_by_plan(fiscal: DataFrame, societies: DataFrame) -> DataFrame:
    """Spend and billed accounts per subscription plan and fiscal year."""
    return fiscal.join(first_plan(societies), "societyId", "left").groupBy("fiscal_year", "plan").agg(
        F.count(F.lit(1)).alias("accounts"), F.sum("total").cast("decimal(18,2)").alias("total"))


def _size_class(amount: str) -> Column:
    """Class of an amount on a logarithmic scale, about 1% wide.  It never falls
    as the amount rises, and there are at most a few thousand classes."""
    value = F.col(amount).cast("double")
    return (F.signum(value) * F.floor(100 * F.log1p(F.abs(value)))).cast("int")


def spend_pareto(fiscal: DataFrame, share: float = 0.8) -> DataFrame:
    """How few accounts make up ``share`` (above 0, at most 1) of each fiscal
    year's positive spend: the smallest n whose top-n totals reach that share.

    Equal totals are counted first, then summed by size class.  Only the class
    in which a year reaches its share is put in order, so no task holds a
    year's accounts."""
    if not 0 < share <= 1:
        raise ValueError("share must be above 0 and at most 1")
    totals = fiscal.where(F.col("total") > 0).groupBy("fiscal_year", "total").agg(
        F.count(F.lit(1)).alias("n"), F.sum("total").alias("amount")).withColumn("class", _size_class("total"))
    year = Window.partitionBy("fiscal_year")  # one row per class
    above = year.orderBy(F.desc("class")).rowsBetween(Window.unboundedPreceding, -1)
    reached = (F.col("ahead") < F.col("target")) & (F.col("ahead") + F.col("amount") >= F.col("target"))
    classes = totals.groupBy("fiscal_year", "class").agg(F.sum("n").alias("n"), F.sum("amount").alias("amount")).select(
        "fiscal_year", "class", "amount", F.sum("n").over(year).alias("accounts"), F.sum("amount").over(year).alias("year_total"),
        F.coalesce(F.sum("n").over(above), F.lit(0)).alias("n_above"),
        F.coalesce(F.sum("amount").over(above), F.lit(0)).alias("ahead")) \
        .withColumn("target", F.col("year_total") * F.lit(Decimal(str(share)))).where(reached) \
        .drop("amount").withColumnRenamed("ahead", "above")
    before = Window.partitionBy("fiscal_year", "class").orderBy(F.desc("total")).rowsBetween(Window.unboundedPreceding, -1)
    last = totals.join(classes, ["fiscal_year", "class"]).select(
        "*", (F.col("above") + F.coalesce(F.sum("amount").over(before), F.lit(0))).alias("ahead"),
        (F.col("n_above") + F.coalesce(F.sum("n").over(before), F.lit(0))).alias("n_ahead")).where(reached)
    # Of the accounts with this total, as many as the rest of the target takes.
    needed = F.col("n_ahead") + F.expr("(target - ahead) div total + if((target - ahead) % total > 0, 1, 0)")
    return last.select("fiscal_year", "accounts", needed.alias("accounts_needed"),
                       (needed / F.col("accounts")).alias("account_share"),
                       F.col("year_total").cast("decimal(18,2)").alias("year_total"))


def exact_spend_quantiles(spend: DataFrame) -> DataFrame:
    """Exact median and 90th percentile of account monthly spend per month
    (linear interpolation between order statistics).

    Equal amounts are counted first, then summed by size class.  Only classes
    that hold one of the wanted ranks are put in order, so no task holds a
    month's accounts."""
    amounts = spend.groupBy("yearMonth", "totalAmount").agg(F.count(F.lit(1)).alias("n")) \
        .withColumn("class", _size_class("totalAmount"))
    month = Window.partitionBy("yearMonth")  # one row per class
    points = {name: F.lit(p) * (F.col("accounts") - 1).cast("double") for name, p in (("median", 0.5), ("p90", 0.9))}
    ranks = {}
    for name, at in points.items():
        ranks[f"{name}_lo"] = F.floor(at) + 1
        ranks[f"{name}_hi"] = F.least(F.floor(at) + 2, F.col("accounts"))

    def holds(rank: Column) -> Column:
        return (rank > F.col("upto") - F.col("n")) & (rank <= F.col("upto"))

    classes = amounts.groupBy("yearMonth", "class").agg(F.sum("n").alias("n")).select(
        "yearMonth", "class", "n", F.sum("n").over(month).alias("accounts"), F.sum("n").over(month.orderBy("class")).alias("upto")) \
        .where(reduce(Column.__or__, map(holds, ranks.values()))) \
        .select("yearMonth", "class", "accounts", (F.col("upto") - F.col("n")).alias("below"))
    within = Window.partitionBy("yearMonth", "class").orderBy("totalAmount")
    near = amounts.join(classes, ["yearMonth", "class"]).withColumn("upto", F.col("below") + F.sum("n").over(within))
    value = F.col("totalAmount").cast("double")
    out = near.groupBy("yearMonth", "accounts").agg(
        *[F.max(F.when(holds(rank), value)).alias(name) for name, rank in ranks.items()])
    return out.select("yearMonth", "accounts", *[
        (F.col(f"{name}_lo") + (at - F.floor(at)) * (F.col(f"{name}_hi") - F.col(f"{name}_lo"))).alias(name)
        for name, at in points.items()])


def approx_spend_quantiles(spend: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile per month from a mergeable
    quantile sketch (rank error at most n / ``accuracy``)."""
    qs = F.percentile_approx("totalAmount", [0.5, 0.9], accuracy)
    out = spend.groupBy("yearMonth").agg(F.count(F.lit(1)).alias("accounts"), qs.alias("q"))
    return out.select("yearMonth", "accounts", F.col("q")[0].cast("double").alias("median"),
                      F.col("q")[1].cast("double").alias("p90"))


def portfolio_sql(monthly_spend_sql: str) -> dict[str, str]:
    """DuckDB statements of the portfolio reports over the landed tables."""
    ms = f"WITH ms AS ({monthly_spend_sql}), msi AS (SELECT *, year * 12 + month - 1 AS m FROM ms)"
    ym = "printf('%04d-%02d', CAST(floor({0} / 12) AS INTEGER), CAST({0} % 12 + 1 AS INTEGER))"
    fy = ms + """, fy AS (
SELECT societyId, max(societyName) AS societyName,
  CASE WHEN month >= 10 THEN printf('%d-%d', year, year + 1) ELSE printf('%d-%d', year - 1, year) END AS fiscal_year,
  sum(totalAmount) AS total FROM msi GROUP BY ALL)"""
    return {
        "monthly_active_accounts": ms + f""",
act AS (SELECT DISTINCT societyId, m FROM msi WHERE totalAmount > 0),
cal AS (SELECT unnest(range((SELECT min(m) FROM msi), (SELECT max(m) FROM msi) + 1)) AS m),
firsts AS (SELECT societyId, min(m) AS f FROM act GROUP BY societyId)
SELECT {ym.format('c.m')} AS yearMonth,
  (SELECT count(*) FROM act a WHERE a.m = c.m) AS active,
  (SELECT count(*) FROM firsts f WHERE f.f = c.m) AS new,
  (SELECT count(*) FROM act a JOIN act b ON b.societyId = a.societyId AND b.m = a.m - 1 WHERE a.m = c.m) AS retained,
  (SELECT count(*) FROM act a WHERE a.m = c.m) - (SELECT count(*) FROM firsts f WHERE f.f = c.m)
    - (SELECT count(*) FROM act a JOIN act b ON b.societyId = a.societyId AND b.m = a.m - 1 WHERE a.m = c.m) AS reactivated,
  (SELECT count(*) FROM act b WHERE b.m = c.m - 1 AND NOT EXISTS (
     SELECT 1 FROM act a WHERE a.societyId = b.societyId AND a.m = c.m)) AS churned
FROM cal c""",
        "spend_cohorts": ms + f""",
coh AS (SELECT societyId, min(m) AS c FROM msi WHERE totalAmount > 0 GROUP BY societyId),
sizes AS (SELECT c, count(*) AS cohort_size FROM coh GROUP BY c),
grid AS (SELECT s.c, s.cohort_size, k FROM sizes s, LATERAL (SELECT unnest(range(0, (SELECT max(m) FROM msi) - s.c + 1)) AS k))
SELECT {ym.format('g.c')} AS cohort, CAST(g.k AS INTEGER) AS months_since, g.cohort_size,
  (SELECT count(*) FROM coh JOIN msi x USING (societyId) WHERE coh.c = g.c AND x.m = g.c + g.k AND x.totalAmount > 0) AS accounts,
  CAST(coalesce((SELECT sum(x.totalAmount) FROM coh JOIN msi x USING (societyId) WHERE coh.c = g.c AND x.m = g.c + g.k), 0)
       AS DECIMAL(18,2)) AS total
FROM grid g""",
        "spend_rollup": ms + """,
r AS (SELECT ms.*, s.status FROM ms LEFT JOIN societies s ON s._id = ms.societyId)
SELECT 'detail' AS level, yearMonth, status, CAST(sum(totalAmount) AS DECIMAL(18,2)) AS total, count(DISTINCT societyId) AS accounts
FROM r GROUP BY yearMonth, status
UNION ALL SELECT 'month', yearMonth, NULL, CAST(sum(totalAmount) AS DECIMAL(18,2)), count(DISTINCT societyId) FROM r GROUP BY yearMonth
UNION ALL SELECT 'all', NULL, NULL, CAST(sum(totalAmount) AS DECIMAL(18,2)), count(DISTINCT societyId) FROM r""",
        "spend_by_plan": fy + """
SELECT fiscal_year, list_filter(s.settings.subscriptions, lambda x: x.name IS NOT NULL)[1].name AS plan,
  count(*) AS accounts, CAST(sum(total) AS DECIMAL(18,2)) AS total
FROM fy LEFT JOIN societies s ON s._id = fy.societyId GROUP BY ALL""",
        "top_accounts_by_fiscal_year": fy + """
SELECT * FROM (
  SELECT fiscal_year, CAST(row_number() OVER (PARTITION BY fiscal_year ORDER BY total DESC, societyId) AS INTEGER) AS rank,
    societyId, societyName, CAST(total AS DECIMAL(18,2)) AS total FROM fy) WHERE rank <= 20""",
        "spend_pareto": fy + """,
p AS (SELECT * FROM fy WHERE total > 0),
c AS (SELECT fiscal_year, total, sum(total) OVER (PARTITION BY fiscal_year ORDER BY total DESC, societyId
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
        row_number() OVER (PARTITION BY fiscal_year ORDER BY total DESC, societyId) AS n,
        sum(total) OVER (PARTITION BY fiscal_year) AS yt FROM p)
SELECT fiscal_year, count(*) AS accounts, min(n) FILTER (WHERE cum >= 0.8 * yt) AS accounts_needed,
  min(n) FILTER (WHERE cum >= 0.8 * yt) / count(*) AS account_share, CAST(max(yt) AS DECIMAL(18,2)) AS year_total
FROM c GROUP BY fiscal_year""",
        "exact_spend_quantiles": ms + """,
r AS (SELECT yearMonth, CAST(totalAmount AS DOUBLE) AS v, count(*) OVER (PARTITION BY yearMonth) AS n,
        row_number() OVER (PARTITION BY yearMonth ORDER BY totalAmount) AS rn FROM ms),
k AS (SELECT DISTINCT yearMonth, n, 0.5 * CAST(n - 1 AS DOUBLE) AS pm, 0.9 * CAST(n - 1 AS DOUBLE) AS pp FROM r),
s AS (SELECT k.yearMonth, k.n, k.pm, k.pp,
        max(r.v) FILTER (WHERE r.rn = floor(k.pm) + 1) AS m_lo,
        max(r.v) FILTER (WHERE r.rn = least(floor(k.pm) + 2, k.n)) AS m_hi,
        max(r.v) FILTER (WHERE r.rn = floor(k.pp) + 1) AS p_lo,
        max(r.v) FILTER (WHERE r.rn = least(floor(k.pp) + 2, k.n)) AS p_hi
      FROM k JOIN r USING (yearMonth) GROUP BY ALL)
SELECT yearMonth, n AS accounts, m_lo + (pm - floor(pm)) * (m_hi - m_lo) AS median,
  p_lo + (pp - floor(pp)) * (p_hi - p_lo) AS p90
FROM s""",
    }


def spend_bridge(fiscal: DataFrame) -> DataFrame:
    """What changed total spend from each fiscal year to the next.

    Every account's change goes to one cause: ``lost`` (spent the year before
    only), ``new`` (never spent before), ``returned`` (spent before, but not the
    year before), else ``grown`` or ``shrunk``.  ``opening`` plus all causes is
    ``closing``.  Years without any spend inside the range have zeros.
    """
    year, total = F.substring_index("fiscal_year", "-", 1).cast("int"), F.col("total")
    none = F.lit(0).cast("decimal(18,2)")
    first = F.min(F.when(total > 0, year)).over(Window.partitionBy("societyId"))
    # Each total counts in its own year and, as the year before, in the next.
    both = F.array(F.struct(year.alias("year"), total.alias("now"), none.alias("before"), F.lit(True).alias("own")),
                   F.struct((year + 1).alias("year"), none.alias("now"), total.alias("before"), F.lit(False).alias("own")))
    accounts = fiscal.select("societyId", first.alias("first"), F.inline(both)).groupBy("societyId", "year").agg(
        F.min("first").alias("first"), F.sum("now").alias("now"), F.sum("before").alias("before"), F.max("own").alias("own"))
    now, before = F.col("now"), F.col("before")
    cause = F.when((before > 0) & (now <= 0), "lost").when((now > 0) & (F.col("first") == F.col("year")), "new") \
        .when((now > 0) & (before <= 0), "returned").when(now > before, "grown").otherwise("shrunk")
    causes = ("new", "returned", "grown", "shrunk", "lost")
    years = accounts.withColumn("cause", cause).groupBy("year").agg(
        F.max("own").alias("own"), F.sum("before").alias("opening"),
        *[F.sum(F.when(F.col("cause") == c, now - before)).alias(c) for c in causes], F.sum("now").alias("closing"))
    every = Window.partitionBy()  # one row per fiscal year
    following = F.coalesce(F.lead("year").over(every.orderBy("year")), F.col("year") + 1)
    filled = years.select("*", F.min("year").over(every).alias("low"), F.max(F.when(F.col("own"), F.col("year"))).over(every).alias("high"),
                          following.alias("following")) \
        .withColumn("at", F.explode(F.sequence("year", F.col("following") - 1))).where((F.col("at") > F.col("low")) & (F.col("at") <= F.col("high")))
    amounts = [F.coalesce(F.when(F.col("at") == F.col("year"), F.col(c)), none).cast("decimal(18,2)").alias(c)
               for c in ("opening", *causes, "closing")]
    return filled.select(F.concat_ws("-", "at", F.col("at") + 1).alias("fiscal_year"), *amounts)
