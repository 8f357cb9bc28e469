"""Monthly time-series operators on (account, month) rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F


def fill_missing_months(df: DataFrame, months: list[str], key: str = "societyId",
                        month: str = "yearMonth", amount: str = "totalAmount",
                        carry: tuple[str, ...] = ("societyName",)) -> DataFrame:
    """Add a zero row for every month of ``months`` an account lacks; rows
    already present (inside the window or not) are kept as they are.

    The filler rows are the account x window grid (one aggregate per
    account, exploded) minus the existing rows (an anti join), appended by
    column name.  Labels in ``carry`` come from the account's first month.
    Applying it twice changes nothing."""
    firsts = df.groupBy(key).agg(*[F.min_by(c, month).alias(c) for c in carry])
    grid = firsts.select(key, *carry, F.explode(F.array(*map(F.lit, months))).alias(month))
    missing = grid.join(df.select(key, month), [key, month], "left_anti")
    zero = F.lit(0).cast(df.schema[amount].dataType)
    return df.unionByName(missing.withColumn(amount, zero), allowMissingColumns=True)


def with_zero_streak(df: DataFrame, key: str = "societyId", month: str = "yearMonth",
                     amount: str = "totalAmount", out: str = "streak") -> DataFrame:
    """Add the length of the run of zero amounts ending at each row (0 on a
    non-zero row), in month order.  Any non-zero amount, negative included,
    ends a run: rows are grouped into islands by the running count of
    non-zero rows, and zeros are counted within each island."""
    upto = Window.partitionBy(key).orderBy(month).rowsBetween(Window.unboundedPreceding, 0)
    with_island = df.withColumn("_island", F.sum((F.col(amount) != 0).cast("int")).over(upto))
    in_island = Window.partitionBy(key, "_island").orderBy(month).rowsBetween(Window.unboundedPreceding, 0)
    return with_island.withColumn(out, F.sum((F.col(amount) == 0).cast("int")).over(in_island)).drop("_island")


def top1_per_group(df: DataFrame, key: str, value: str, tie: str) -> DataFrame:
    """The row with the greatest non-null ``value`` per ``key`` (first by
    ``tie`` on ties); keys whose values are all null drop out."""
    w = Window.partitionBy(key).orderBy(F.col(value).desc(), F.col(tie))
    return df.dropna(subset=[value]).withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r")
