"""Flags on runs of consecutive rows whose amounts sum to zero."""

from __future__ import annotations

from pyspark.sql import Column, Window, WindowSpec, functions as F


def zero_sum_run_flag(amount: Column, window: WindowSpec, width: int) -> Column:
    """True on every row that belongs to some ``width`` consecutive rows (in
    the window's order) whose amounts, null counting as 0, sum to exactly 0.

    A run starts at a row when the next ``width`` rows exist and sum to 0;
    a row is covered when a run started at it or at one of the ``width - 1``
    rows before it.  Both steps are bounded row frames over one sort.
    """
    ahead = window.rowsBetween(0, width - 1)
    behind = window.rowsBetween(-(width - 1), 0)
    amt = F.coalesce(amount, F.lit(0))
    starts = (F.count(F.lit(1)).over(ahead) == width) & (F.sum(amt).over(ahead) == 0)
    return F.max(starts.cast("int")).over(behind) == 1


def by_account(order: list[Column], key: str = "societyId") -> WindowSpec:
    return Window.partitionBy(key).orderBy(*order)
