"""Spend history per account: fiscal years, lifetime profile, rolling sums,
month-over-month change, anomalies, silent runs and alert back-testing.

All inputs are monthly spend rows (one per account and month), so every
window below is partitioned by account and holds at most one row per
calendar month: no account can skew a task, however many bills it has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from billscope.functions import fiscal_year_of, percent_change



def _zero() -> F.Column:
    return F.lit(0).cast("decimal(18,2)")


def month_index(ym: Column | str) -> Column:
    """Months since year 0 of a ``YYYY-MM`` text, for calendar arithmetic."""
    ym = F.col(ym) if isinstance(ym, str) else ym
    return F.substring(ym, 1, 4).cast("int") * 12 + F.substring(ym, 6, 2).cast("int") - 1


def month_text(index: Column) -> Column:
    """Inverse of :func:`month_index`."""
    return F.format_string("%04d-%02d", F.floor(index / 12).cast("int"), (F.pmod(index, F.lit(12)) + 1).cast("int"))


def fiscal_year_spend(spend: DataFrame) -> DataFrame:
    """Spend per account and October-September fiscal year."""
    return spend.groupBy("societyId", fiscal_year_of("yearMonth").alias("fiscal_year")).agg(
        F.max("societyName").alias("societyName"),
        F.sum("totalAmount").cast("decimal(18,2)").alias("total"),
        F.count(F.lit(1)).alias("months_billed"),
        F.count_if(F.col("totalAmount") > 0).alias("months_positive"),
    ).select("societyId", "societyName", "fiscal_year", "total", "months_billed", "months_positive")


def account_spend_summary(spend: DataFrame) -> DataFrame:
    """Lifetime spend profile of each billed account."""
    s = spend.groupBy("societyId").agg(
        F.max("societyName").alias("societyName"),
        F.min("yearMonth").alias("first_month"), F.max("yearMonth").alias("last_month"),
        F.count(F.lit(1)).alias("months"),
        F.count_if(F.col("totalAmount") == 0).alias("zero_months"),
        F.count_if(F.col("totalAmount") < 0).alias("negative_months"),
        F.sum("totalAmount").cast("decimal(18,2)").alias("total"),
        F.max("totalAmount").alias("max_month"))
    span = month_index("last_month") - month_index("first_month") + 1
    return s.select("societyId", "societyName", "first_month", "last_month", "months", "zero_months",
                    "negative_months", "total", "max_month",
                    (span - F.col("months")).cast("long").alias("gap_months"))


def top_accounts_by_fiscal_year(fiscal: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` highest totals per fiscal year (ties by societyId).

    ``row_number() <= k`` is planned as a window group limit, so each task
    keeps at most ``k`` rows per year before the shuffle."""
    w = Window.partitionBy("fiscal_year").orderBy(F.col("total").desc(), F.col("societyId"))
    return fiscal.select("fiscal_year", F.row_number().over(w).alias("rank"), "societyId",
                         "societyName", "total").where(F.col("rank") <= k)


def _dense_months(spend: DataFrame) -> DataFrame:
    """Every calendar month from each account's first to last month, with
    its total (0 when absent), clustered by account.

    The account's first row carries zero fillers for its whole span; the
    per-(account, month) sum then needs no further shuffle, since rows are
    already partitioned by account."""
    acc = Window.partitionBy("societyId")
    idx = spend.select("societyId", month_index("yearMonth").alias("m"), "totalAmount",
                       F.min(month_index("yearMonth")).over(acc).alias("lo"),
                       F.max(month_index("yearMonth")).over(acc).alias("hi"),
                       F.row_number().over(acc.orderBy("yearMonth")).alias("rn"))
    own = F.array(F.struct(F.col("m").alias("m"), F.col("totalAmount").alias("amt")))
    fill = F.transform(F.sequence("lo", "hi"), lambda x: F.struct(x.alias("m"), _zero().alias("amt")))
    cells = idx.select("societyId", F.inline(F.when(F.col("rn") == 1, F.concat(own, fill)).otherwise(own)))
    return cells.groupBy("societyId", "m").agg(F.sum("amt").cast("decimal(18,2)").alias("month_total"))


def rolling_12m_spend(spend: DataFrame) -> DataFrame:
    """Month total and trailing twelve-month total on a dense calendar."""
    dense = _dense_months(spend)
    w = Window.partitionBy("societyId").orderBy("m").rowsBetween(-11, 0)
    return dense.select("societyId", month_text(F.col("m")).alias("yearMonth"), "month_total",
                        F.sum("month_total").over(w).cast("decimal(18,2)").alias("rolling_12m"))


def month_over_month_change(spend: DataFrame) -> DataFrame:
    """Each monthly spend row against the account's previous calendar month."""
    w = Window.partitionBy("societyId").orderBy("m")
    rows = spend.select("societyId", "yearMonth", month_index("yearMonth").alias("m"),
                        F.col("totalAmount").alias("current"))
    prev = F.when(F.lag("m").over(w) == F.col("m") - 1, F.lag("current").over(w))
    out = rows.select("societyId", "yearMonth", "current", F.coalesce(prev, _zero()).alias("previous"))
    return out.select("*", percent_change("current", "previous").alias("change_pct"))


def spend_anomalies(spend: DataFrame, months: int = 12, threshold: float = 3.0) -> DataFrame:
    """Account-months more than ``threshold`` population standard deviations
    from the mean of the previous ``months`` calendar months (absent as 0).

    The baseline sums come from one range frame over the month index; the
    variance is formed exactly in decimal before the square root."""
    rows = spend.select("societyId", "yearMonth", "totalAmount", month_index("yearMonth").alias("m"))
    w = Window.partitionBy("societyId").orderBy("m")
    base = w.rangeBetween(-months, -1)
    x = F.col("totalAmount")
    s = F.coalesce(F.sum(x).over(base), _zero())
    q = F.coalesce(F.sum(x * x).over(base), F.lit(0).cast("decimal(38,4)"))
    first = F.min("m").over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    stats = rows.select("societyId", "yearMonth", "totalAmount", "m", first.alias("first_m"),
                        s.alias("s"), q.alias("q"))
    n = F.lit(months)
    var_n2 = (F.col("q") * n - F.col("s") * F.col("s")).cast("double")
    mean = F.col("s").cast("double") / n
    std = F.sqrt(F.greatest(var_n2, F.lit(0.0))) / n
    tested = stats.where(F.col("m") >= F.col("first_m") + months).select(
        "societyId", "yearMonth", "totalAmount", mean.alias("mean"), std.alias("std"),
        var_n2.alias("var_n2"))
    z = (F.col("totalAmount").cast("double") - F.col("mean")) / F.col("std")
    return tested.where(F.col("var_n2") > 0).select(
        "societyId", "yearMonth", "totalAmount", "mean", "std", z.alias("z")
    ).where(F.abs(F.col("z")) > threshold)


def zero_spend_runs(spend: DataFrame, min_length: int = 2) -> DataFrame:
    """Maximal runs of consecutive silent months (zero or absent) between an
    account's first and last month.

    One window pass: each non-zero row closes the silent run before it,
    and the account's last row, if silent, closes the trailing run."""
    rows = spend.select("societyId", month_index("yearMonth").alias("m"),
                        (F.col("totalAmount") != 0).alias("loud"))
    w = Window.partitionBy("societyId").orderBy("m")
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    first, last = F.min("m").over(whole), F.max("m").over(whole)
    prev_loud = F.max(F.when(F.col("loud"), F.col("m"))).over(before)
    last_loud = F.max(F.when(F.col("loud"), F.col("m"))).over(upto)
    marks = rows.select(
        "societyId", "m", "loud", last.alias("last"),
        F.coalesce(prev_loud + 1, first).alias("start_before"),
        F.coalesce(last_loud + 1, first).alias("start_trailing"))
    closed = marks.where("loud").select("societyId", F.col("start_before").alias("s"), (F.col("m") - 1).alias("e"))
    trailing = marks.where(~F.col("loud") & (F.col("m") == F.col("last"))).select(
        "societyId", F.col("start_trailing").alias("s"), F.col("m").alias("e"))
    runs = closed.unionByName(trailing).where(F.col("e") - F.col("s") + 1 >= min_length)
    return runs.select("societyId", month_text(F.col("s")).alias("run_start"),
                       month_text(F.col("e")).alias("run_end"),
                       (F.col("e") - F.col("s") + 1).cast("int").alias("months"))


def alert_history(spend: DataFrame, first: str = "2023-04", last: str = "2026-06",
                  lookback_months: int = 6, min_streak: int = 2, day: int = 15) -> DataFrame:
    """The inactivity alert as it would read on day ``day`` of every month
    from ``first`` to ``last``, over all monthly spend rows.

    With as_of inside a month (not the 1st), the alert window is that month
    and the ``lookback_months - 1`` before it.  A month M alerts when its
    last non-zero month L <= M is at least ``min_streak`` months back; the
    streak is M - L capped at the window length.  Months are generated only
    inside each account's gaps between non-zero months, so the work is
    proportional to the alerts produced, with no month-by-month loop.
    """
    if day == 1:
        raise ValueError("use a day after the 1st: the window then has lookback_months months")
    cap = lookback_months
    lo, hi = month_index(F.lit(first)), month_index(F.lit(last))
    rows = spend.select("societyId", "societyName", month_index("yearMonth").alias("m"),
                        (F.col("totalAmount") != 0).alias("loud"))
    w = Window.partitionBy("societyId").orderBy("m")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    prev_loud = F.max(F.when(F.col("loud"), F.col("m"))).over(before)
    last_loud = F.max(F.when(F.col("loud"), F.col("m"))).over(upto)
    is_last = F.lead("m").over(w).isNull()
    # Each non-zero month closes the gap after the previous one; the
    # account's last row opens the gap after its last non-zero month.
    marked = rows.select("societyId", "societyName", "loud", "m", prev_loud.alias("p"),
                         last_loud.alias("l"), is_last.alias("is_last"))
    gap = F.struct(F.col("p").alias("a"), F.col("m").alias("b"))
    tail_seg = F.struct(F.col("l").alias("a"), F.lit(None).cast("int").alias("b"))
    segs = F.array_compact(F.array(F.when(F.col("loud"), gap), F.when(F.col("is_last"), tail_seg)))
    segments = marked.select("societyId", "societyName", F.inline(segs))
    start = F.greatest(F.coalesce(F.col("a") + min_streak, lo), lo)
    end = F.least(F.coalesce(F.col("b") - 1, hi), hi)
    months = segments.where(start <= end).select(
        "societyId", "societyName", "a", F.explode(F.sequence(start, end)).alias("M"))
    streak = F.when(F.col("a").isNull(), F.lit(cap)).otherwise(F.least(F.col("M") - F.col("a"), F.lit(cap)))
    ym = month_text(F.col("M"))
    return months.select(
        F.to_date(F.concat(ym, F.lit(f"-{day:02d}"))).alias("as_of"),
        "societyId", "societyName", ym.alias("yearMonth"),
        streak.cast("int").alias("warning_month"),
    ).where(F.col("warning_month") >= min_streak)


def history_sql(monthly_spend_sql: str) -> dict[str, str]:
    """DuckDB statements of the history reports over the landed tables,
    built on dense calendars and self-joins rather than window frames."""
    ms = f"WITH ms AS ({monthly_spend_sql}), msi AS (SELECT *, year * 12 + month - 1 AS m FROM ms)"
    span = """, span AS (SELECT societyId, min(m) AS lo, max(m) AS hi FROM msi GROUP BY societyId),
dense AS (
  SELECT s.societyId, g.m, coalesce(x.totalAmount, 0) AS amt, x.totalAmount IS NOT NULL AS present
  FROM span s, LATERAL (SELECT unnest(range(s.lo, s.hi + 1)) AS m) g
  LEFT JOIN msi x ON x.societyId = s.societyId AND x.m = g.m
)"""
    ym = "printf('%04d-%02d', CAST(floor({0} / 12) AS INTEGER), CAST({0} % 12 + 1 AS INTEGER))"
    return {
        "fiscal_year_spend": ms + """
SELECT societyId, max(societyName) AS societyName,
  CASE WHEN month >= 10 THEN printf('%d-%d', year, year + 1) ELSE printf('%d-%d', year - 1, year) END AS fiscal_year,
  CAST(sum(totalAmount) AS DECIMAL(18,2)) AS total, count(*) AS months_billed,
  count(*) FILTER (WHERE totalAmount > 0) AS months_positive
FROM msi GROUP BY ALL""",
        "account_spend_summary": ms + """
SELECT societyId, max(societyName) AS societyName, min(yearMonth) AS first_month, max(yearMonth) AS last_month,
  count(*) AS months, count(*) FILTER (WHERE totalAmount = 0) AS zero_months,
  count(*) FILTER (WHERE totalAmount < 0) AS negative_months,
  CAST(sum(totalAmount) AS DECIMAL(18,2)) AS total, max(totalAmount) AS max_month,
  CAST(max(m) - min(m) + 1 - count(*) AS BIGINT) AS gap_months
FROM msi GROUP BY societyId""",
        "rolling_12m_spend": ms + span + f"""
SELECT d.societyId, {ym.format('d.m')} AS yearMonth, CAST(d.amt AS DECIMAL(18,2)) AS month_total,
  CAST((SELECT sum(e.amt) FROM dense e WHERE e.societyId = d.societyId AND e.m BETWEEN d.m - 11 AND d.m)
       AS DECIMAL(18,2)) AS rolling_12m
FROM dense d""",
        "month_over_month_change": ms + """
SELECT a.societyId, a.yearMonth, a.totalAmount AS current, CAST(coalesce(b.totalAmount, 0) AS DECIMAL(18,2)) AS previous,
  CASE WHEN a.totalAmount = 0 AND coalesce(b.totalAmount, 0) = 0 THEN 0.0
       WHEN coalesce(b.totalAmount, 0) = 0 THEN CAST('Infinity' AS DOUBLE)
       WHEN a.totalAmount = 0 THEN -100.0
       ELSE round_even(CAST(a.totalAmount - b.totalAmount AS DOUBLE) / abs(CAST(b.totalAmount AS DOUBLE)) * 100, 2) END AS change_pct
FROM msi a LEFT JOIN msi b ON b.societyId = a.societyId AND b.m = a.m - 1""",
        "zero_spend_runs": ms + span + f""",
silent AS (SELECT societyId, m, m - row_number() OVER (PARTITION BY societyId ORDER BY m) AS grp
           FROM dense WHERE amt = 0)
SELECT societyId, {ym.format('min(m)')} AS run_start, {ym.format('max(m)')} AS run_end, CAST(count(*) AS INTEGER) AS months
FROM silent GROUP BY societyId, grp HAVING count(*) >= 2""",
        "spend_anomalies": ms + """,
base AS (
  SELECT a.societyId, a.yearMonth, a.totalAmount, a.m,
    (SELECT coalesce(sum(b.totalAmount), 0) FROM msi b WHERE b.societyId = a.societyId AND b.m BETWEEN a.m - 12 AND a.m - 1) AS s,
    (SELECT coalesce(sum(b.totalAmount * b.totalAmount), 0) FROM msi b WHERE b.societyId = a.societyId AND b.m BETWEEN a.m - 12 AND a.m - 1) AS q,
    (SELECT min(b.m) FROM msi b WHERE b.societyId = a.societyId) AS first_m
  FROM msi a
), st AS (
  SELECT *, CAST(s AS DOUBLE) / 12 AS mean, sqrt(CAST(12 * q - s * s AS DOUBLE)) / 12 AS std FROM base
  WHERE m >= first_m + 12 AND 12 * q - s * s > 0
)
SELECT societyId, yearMonth, totalAmount, mean, std, (CAST(totalAmount AS DOUBLE) - mean) / std AS z
FROM st WHERE abs((CAST(totalAmount AS DOUBLE) - mean) / std) > 3""",
        "alert_history": ms + f""",
accts AS (SELECT societyId, max(societyName) AS societyName FROM ms GROUP BY societyId),
months AS (SELECT unnest(range(2023 * 12 + 3, 2026 * 12 + 6)) AS mm),
grid AS (
  SELECT a.societyId, a.societyName, mm,
    (SELECT max(x.m) FROM msi x WHERE x.societyId = a.societyId AND x.m <= mm AND x.totalAmount <> 0) AS last_loud
  FROM accts a, months
)
SELECT make_date(CAST(floor(mm / 12) AS INTEGER), CAST(mm % 12 + 1 AS INTEGER), 15) AS as_of, societyId, societyName,
  {ym.format('mm')} AS yearMonth,
  CAST(CASE WHEN last_loud IS NULL THEN 6 ELSE least(mm - last_loud, 6) END AS INTEGER) AS warning_month
FROM grid WHERE (CASE WHEN last_loud IS NULL THEN 6 ELSE least(mm - last_loud, 6) END) >= 2""",
    }
