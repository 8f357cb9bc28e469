"""Consumption report, spend variation and inactivity alerts: the layouts
built on monthly spend (one row per account and UTC month)."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window, functions as F

from billscope.functions.fiscal import (
    FISCAL_MONTH_NAMES, FISCAL_START_MONTH, FISCAL_YEAR_RANGES,
    fiscal_position, fiscal_year_label, month_name_to_number,
)
from billscope.operators.runs import by_account, zero_sum_run_flag


def fiscal_year_column(label: str) -> str:
    """Column name of a fiscal year, e.g. ``fy_2022_2023``."""
    return "fy_" + label.replace("-", "_")


def _bit(month):
    return F.pow(F.lit(2), month).cast("int")


def _account_names(spend: DataFrame) -> DataFrame:
    # An account id carries one name, so any aggregate of it is that name.
    return F.max("societyName").alias("societyName")


def consumption_report(spend: DataFrame, with_pair_flag: bool = False,
                       ranges=FISCAL_YEAR_RANGES, start: int = FISCAL_START_MONTH,
                       names: tuple[str, ...] = FISCAL_MONTH_NAMES) -> DataFrame:
    """Account x fiscal-month layout of monthly spend.

    Each account gets its monthly spend rows, labelled by fiscal month, plus a
    placeholder row (null yearMonth) for each fiscal month it was never billed
    in, in any year.  Placeholders come from a 12-bit mask of the account's
    billed calendar months, computed in the same window pass as the rows,
    so neither a calendar join nor a second pass over spend is needed.

    ``warning`` is 3 on rows covered by a zero-sum run of 3 consecutive rows
    (rows ordered by yearMonth, then placeholders by fiscal month).  With
    ``with_pair_flag``, rows covered by a zero-sum pair but by no such triple
    get 2.
    """
    acc = Window.partitionBy("societyId")
    rows = spend.select(
        "societyName", "societyId", "yearMonth", "totalAmount",
        fiscal_position("month", start).alias("pos"),
        F.bit_or(_bit(F.col("month"))).over(acc).alias("mask"),
        F.row_number().over(acc.orderBy("yearMonth")).alias("rn"))
    own = F.array(F.struct("yearMonth", "totalAmount", "pos"))
    missing = F.filter(F.array(*[
        F.struct(F.lit(None).cast("string").alias("yearMonth"),
                 F.lit(None).cast("decimal(18,2)").alias("totalAmount"),
                 F.lit(p).alias("pos"),
                 month_name_to_number(F.lit(name), start, names).alias("cal")) for p, name in enumerate(names, 1)]),
        lambda x: F.col("mask").bitwiseAND(_bit(x["cal"])) == 0)
    placeholders = F.transform(missing, lambda x: F.struct(
        x["yearMonth"].alias("yearMonth"), x["totalAmount"].alias("totalAmount"), x["pos"].alias("pos")))
    items = F.when(F.col("rn") == 1, F.concat(own, placeholders)).otherwise(own)
    # The account's first row also carries its placeholders, so the grid
    # comes from one window pass and stays partitioned by account.
    grid = rows.select("societyName", "societyId", F.inline(items))

    w = by_account([F.col("yearMonth").asc_nulls_last(), F.col("pos").asc()])
    in3 = zero_sum_run_flag(F.col("totalAmount"), w, 3)
    warning = F.when(in3, F.lit(3))
    if with_pair_flag:
        warning = warning.when(zero_sum_run_flag(F.col("totalAmount"), w, 2), F.lit(2))

    label_names = F.array(*map(F.lit, names))
    fy_cols = [F.when(F.col("yearMonth").between(lo, hi), F.col("totalAmount"))
               .alias(fiscal_year_column(label)) for label, lo, hi in ranges]
    return grid.select(
        "societyName", "societyId",
        F.format_string("%02d-%s", F.col("pos"), F.element_at(label_names, F.col("pos"))).alias("mois"),
        "yearMonth", *fy_cols,
        warning.cast("int").alias("warning"),
        fiscal_year_label("yearMonth", ranges).alias("range"),
    )


def spend_variation(spend: DataFrame, fiscal_year_start: int = 2024,
                    start: int = FISCAL_START_MONTH,
                    names: tuple[str, ...] = FISCAL_MONTH_NAMES) -> DataFrame:
    """Spend per account and fiscal month in fiscal year N (starting in
    ``fiscal_year_start``) against N-1, with the percentage change.

    One aggregate per account computes all 24 month sums as conditional sums
    (absent as 0), then the 12 fiscal months are exploded: a single shuffle,
    no calendar join.
    """
    from billscope.functions.rules import percent_change

    ym_date = F.to_date(F.concat("yearMonth", F.lit("-01")))
    fy_first = F.year(F.add_months(ym_date, -(start - 1)))
    pos = fiscal_position("month", start)
    zero = F.lit(0).cast("decimal(18,2)")
    aggs = [_account_names(spend)]
    for p in range(1, 13):
        for tag, year in (("n", fiscal_year_start), ("p", fiscal_year_start - 1)):
            aggs.append(F.coalesce(F.sum(F.when((pos == p) & (fy_first == year), F.col("totalAmount"))),
                                   zero).cast("decimal(18,2)").alias(f"{tag}{p}"))
    per_account = spend.groupBy("societyId").agg(*aggs)
    cells = F.array(*[F.struct(F.lit(p).alias("pos"), F.col(f"n{p}").alias("amount_n"),
                               F.col(f"p{p}").alias("amount_n_1")) for p in range(1, 13)])
    label_names = F.array(*map(F.lit, names))
    return per_account.select("societyId", "societyName", F.inline(cells)).select(
        "societyId", "societyName",
        F.format_string("%02d-%s", F.col("pos"), F.element_at(label_names, F.col("pos"))).alias("mois"),
        "amount_n", "amount_n_1",
        percent_change("amount_n", "amount_n_1").alias("variation_pct"))


def alert_window(as_of: date, lookback_months: int = 6) -> list[str]:
    """Months (``YYYY-MM``) whose first day d satisfies
    as_of - lookback <= d <= as_of: 6 months, or 7 when as_of is a 1st."""
    def shift(y: int, m: int, k: int) -> tuple[int, int]:
        t = y * 12 + (m - 1) + k
        return t // 12, t % 12 + 1
    ly, lm = shift(as_of.year, as_of.month, -lookback_months)
    import calendar
    lo = date(ly, lm, min(as_of.day, calendar.monthrange(ly, lm)[1]))
    y, m = (ly, lm) if lo.day == 1 else shift(ly, lm, 1)
    out = []
    while (y, m) <= (as_of.year, as_of.month):
        out.append(f"{y:04d}-{m:02d}")
        y, m = shift(y, m, 1)
    return out


def inactivity_streaks(spend: DataFrame, as_of: date, lookback_months: int = 6,
                       min_streak: int = 2) -> DataFrame:
    """Per account of ``spend`` (any month), the run of zero or absent months
    in the alert window ending at ``as_of``'s month; accounts with a run of at
    least ``min_streak`` months.

    The run is the number of window months after the last non-zero month
    inside the window (the whole window if there is none), so it takes one
    aggregate per account; no dense calendar is built.  Months after as_of
    are ignored.
    """
    window = alert_window(as_of, lookback_months)
    current = window[-1]
    in_window = F.col("yearMonth").isin(window)
    per_account = spend.groupBy("societyId").agg(
        _account_names(spend),
        F.max(F.when(in_window & (F.col("totalAmount") != 0), F.col("yearMonth"))).alias("last_nz"))
    index = F.create_map(*[x for i, ym in enumerate(window) for x in (F.lit(ym), F.lit(i))])
    streak = F.when(F.col("last_nz").isNull(), F.lit(len(window))).otherwise(
        F.lit(len(window) - 1) - F.element_at(index, F.col("last_nz")))
    return per_account.select(
        "societyId", "societyName", F.lit(current).alias("yearMonth"),
        streak.cast("int").alias("warning_month")
    ).where(F.col("warning_month") >= min_streak)


def inactivity_alerts(spend: DataFrame, as_of: date, lookback_months: int = 6,
                      min_streak: int = 2) -> DataFrame:
    """Accounts whose spend has been zero or absent for at least
    ``min_streak`` consecutive months ending in as_of's month."""
    s = inactivity_streaks(spend, as_of, lookback_months, min_streak)
    return s.select(F.lit(0).cast("decimal(18,2)").alias("totalAmount"),
                    "societyName", "societyId", "yearMonth", "warning_month")


#: Fiscal calendar for the DuckDB statements below: position, calendar
#: month and name of each fiscal month.
_FISCAL_CALENDAR_SQL = """
SELECT * FROM (VALUES
  (1, 10, 'octobre'), (2, 11, 'novembre'), (3, 12, 'décembre'), (4, 1, 'janvier'),
  (5, 2, 'février'), (6, 3, 'mars'), (7, 4, 'avril'), (8, 5, 'mai'),
  (9, 6, 'juin'), (10, 7, 'juillet'), (11, 8, 'août'), (12, 9, 'septembre')
) AS t(pos, m, name)
"""


def consumption_report_sql(monthly_spend_sql: str, with_pair_flag: bool = False) -> str:
    """DuckDB statement of the consumption report: an explicit account x
    fiscal-month grid and self-joins over consecutive row numbers."""
    pair = """
      WHEN EXISTS (SELECT 1 FROM pairs p WHERE p.societyId = o.societyId
                   AND p.rn BETWEEN o.rn - 1 AND o.rn) THEN 2""" if with_pair_flag else ""
    return f"""
WITH ms AS ({monthly_spend_sql}),
cal AS ({_FISCAL_CALENDAR_SQL}),
accts AS (SELECT DISTINCT societyName, societyId FROM ms),
grid AS (
  SELECT a.societyName, a.societyId, c.pos, c.name, ms.yearMonth, ms.totalAmount
  FROM accts a CROSS JOIN cal c
  LEFT JOIN ms ON ms.societyId = a.societyId AND ms.month = c.m
),
o AS (
  SELECT *, row_number() OVER (PARTITION BY societyId ORDER BY yearMonth NULLS LAST, pos) AS rn
  FROM grid
),
triples AS (
  SELECT a.societyId, a.rn FROM o a
  JOIN o b ON b.societyId = a.societyId AND b.rn = a.rn + 1
  JOIN o c ON c.societyId = a.societyId AND c.rn = a.rn + 2
  WHERE coalesce(a.totalAmount, 0) + coalesce(b.totalAmount, 0) + coalesce(c.totalAmount, 0) = 0
),
pairs AS (
  SELECT a.societyId, a.rn FROM o a
  JOIN o b ON b.societyId = a.societyId AND b.rn = a.rn + 1
  WHERE coalesce(a.totalAmount, 0) + coalesce(b.totalAmount, 0) = 0
)
SELECT o.societyName, o.societyId, lpad(CAST(o.pos AS VARCHAR), 2, '0') || '-' || o.name AS mois,
       o.yearMonth,
       CASE WHEN o.yearMonth BETWEEN '2022-10' AND '2023-09' THEN o.totalAmount END AS fy_2022_2023,
       CASE WHEN o.yearMonth BETWEEN '2023-10' AND '2024-09' THEN o.totalAmount END AS fy_2023_2024,
       CASE WHEN o.yearMonth BETWEEN '2024-10' AND '2025-09' THEN o.totalAmount END AS fy_2024_2025,
       CAST(CASE
         WHEN EXISTS (SELECT 1 FROM triples t WHERE t.societyId = o.societyId
                      AND t.rn BETWEEN o.rn - 2 AND o.rn) THEN 3{pair}
       END AS INTEGER) AS warning,
       CASE WHEN o.yearMonth BETWEEN '2022-10' AND '2023-09' THEN '2022-2023'
            WHEN o.yearMonth BETWEEN '2023-10' AND '2024-09' THEN '2023-2024'
            WHEN o.yearMonth BETWEEN '2024-10' AND '2025-09' THEN '2024-2025' END AS range
FROM o
"""


def inactivity_alerts_sql(monthly_spend_sql: str, as_of: str = "2026-06-15") -> str:
    """DuckDB statement of the inactivity alerts on a dense account x window
    grid: the streak counts window months m such that every month from m to
    the current month has zero spend."""
    return f"""
WITH ms AS ({monthly_spend_sql}),
win AS (
  SELECT strftime(d, '%Y-%m') AS ym FROM generate_series(
      date_trunc('month', DATE '{as_of}' - INTERVAL 6 MONTH), DATE '{as_of}', INTERVAL 1 MONTH) g(d)
  WHERE d >= DATE '{as_of}' - INTERVAL 6 MONTH
),
accts AS (SELECT DISTINCT societyName, societyId FROM ms),
dense AS (
  SELECT a.societyId, w.ym, coalesce(ms.totalAmount, 0) AS amt
  FROM accts a CROSS JOIN win w LEFT JOIN ms ON ms.societyId = a.societyId AND ms.yearMonth = w.ym
),
streaks AS (
  SELECT d.societyId, count(*) AS streak FROM dense d
  WHERE NOT EXISTS (SELECT 1 FROM dense e WHERE e.societyId = d.societyId
                    AND e.ym >= d.ym AND e.amt <> 0)
  GROUP BY d.societyId
)
SELECT CAST(0 AS DECIMAL(18,2)) AS totalAmount, a.societyName, a.societyId,
       strftime(DATE '{as_of}', '%Y-%m') AS yearMonth, CAST(s.streak AS INTEGER) AS warning_month
FROM streaks s JOIN accts a USING (societyId)
WHERE s.streak >= 2
"""


def spend_variation_sql(monthly_spend_sql: str, year: int = 2024) -> str:
    """DuckDB statement of the spend variation for fiscal year ``year``."""
    return f"""
WITH ms AS ({monthly_spend_sql}),
cal AS ({_FISCAL_CALENDAR_SQL}),
accts AS (SELECT DISTINCT societyName, societyId FROM ms),
cells AS (
  SELECT a.societyId, a.societyName, c.pos, c.name,
    CAST(coalesce((SELECT sum(totalAmount) FROM ms WHERE ms.societyId = a.societyId AND ms.month = c.m
       AND ms.yearMonth BETWEEN '{year}-10' AND '{year + 1}-09'), 0) AS DECIMAL(18,2)) AS amount_n,
    CAST(coalesce((SELECT sum(totalAmount) FROM ms WHERE ms.societyId = a.societyId AND ms.month = c.m
       AND ms.yearMonth BETWEEN '{year - 1}-10' AND '{year}-09'), 0) AS DECIMAL(18,2)) AS amount_n_1
  FROM accts a CROSS JOIN cal c
)
SELECT societyId, societyName, lpad(CAST(pos AS VARCHAR), 2, '0') || '-' || name AS mois,
       amount_n, amount_n_1,
       CASE WHEN amount_n = 0 AND amount_n_1 = 0 THEN 0.0
            WHEN amount_n_1 = 0 THEN CAST('Infinity' AS DOUBLE)
            WHEN amount_n = 0 THEN -100.0
            ELSE round_even(CAST(amount_n - amount_n_1 AS DOUBLE) / abs(CAST(amount_n_1 AS DOUBLE)) * 100, 2)
       END AS variation_pct
FROM cells
"""


def inactivity_alerts_dense(spend: DataFrame, as_of: date, lookback_months: int = 6,
                            min_streak: int = 2) -> DataFrame:
    """The inactivity alerts built on a dense calendar, step by step: fill
    the window months an account lacks with zero rows, measure zero runs,
    keep the run on as_of's month, then the top row per account.  Gives the
    same rows as :func:`inactivity_alerts`, which needs one aggregate only."""
    from billscope.operators.timeseries import fill_missing_months, top1_per_group, with_zero_streak

    window = alert_window(as_of, lookback_months)
    current = window[-1]
    rows = spend.select("societyId", "societyName", "yearMonth", "totalAmount")
    # Every account with spend in any month takes part, even one first
    # billed after as_of: its window months are all absent, so all zero.
    dense = fill_missing_months(rows, window)
    in_window = with_zero_streak(dense.where(F.col("yearMonth").isin(window)))
    marked = in_window.withColumn("warning_month", F.when(
        (F.col("yearMonth") == current) & (F.col("streak") >= min_streak), F.col("streak")).cast("int"))
    top = top1_per_group(marked, "societyId", "warning_month", "yearMonth")
    return top.select(F.lit(0).cast("decimal(18,2)").alias("totalAmount"), "societyName", "societyId",
                      "yearMonth", "warning_month")
