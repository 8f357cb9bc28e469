"""October-to-September fiscal calendar with French month names."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column, functions as F

#: Fiscal months in fiscal order, starting in October (French month names).
FISCAL_MONTH_NAMES = (
    "octobre", "novembre", "décembre", "janvier", "février", "mars",
    "avril", "mai", "juin", "juillet", "août", "septembre",
)
FISCAL_START_MONTH = 10

#: The fiscal years the consumption report spreads into columns:
#: (label, first month, last month), both months inclusive.
FISCAL_YEAR_RANGES = (
    ("2022-2023", "2022-10", "2023-09"),
    ("2023-2024", "2023-10", "2024-09"),
    ("2024-2025", "2024-10", "2025-09"),
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def calendar_month_of_position(pos: int, start: int = FISCAL_START_MONTH) -> int:
    """Calendar month number (1-12) of fiscal position ``pos`` (1-12)."""
    return (start - 1 + pos - 1) % 12 + 1


def fiscal_position(month: Column | str, start: int = FISCAL_START_MONTH) -> Column:
    """Position 1-12 of a calendar month number within the fiscal year."""
    return F.pmod(_col(month) - F.lit(start), F.lit(12)) + F.lit(1)


def fiscal_month_label(month: Column | str, start: int = FISCAL_START_MONTH,
                       names: tuple[str, ...] = FISCAL_MONTH_NAMES) -> Column:
    """Sortable label such as ``01-octobre`` for a calendar month number."""
    pos = fiscal_position(month, start)
    return F.format_string("%02d-%s", pos, F.element_at(F.array(*map(F.lit, names)), pos))


def month_name_to_number(name: Column | str, start: int = FISCAL_START_MONTH,
                         names: tuple[str, ...] = FISCAL_MONTH_NAMES) -> Column:
    """Calendar month number of a month name; null for an unknown name."""
    pairs = chain.from_iterable(
        (F.lit(n), F.lit(calendar_month_of_position(i + 1, start))) for i, n in enumerate(names))
    return F.try_element_at(F.create_map(*pairs), _col(name))


def fiscal_year_of(year_month: Column | str, start: int = FISCAL_START_MONTH) -> Column:
    """Fiscal year label ``Y-(Y+1)`` of a ``YYYY-MM`` month (any year)."""
    ym = _col(year_month)
    y = F.substring(ym, 1, 4).cast("int")
    m = F.substring(ym, 6, 2).cast("int")
    first = F.when(m >= start, y).otherwise(y - 1) if start > 1 else y
    return F.when(ym.isNotNull(), F.format_string("%d-%d", first, first + 1))


def fiscal_year_label(year_month: Column | str,
                      ranges: tuple[tuple[str, str, str], ...] = FISCAL_YEAR_RANGES) -> Column:
    """Label of the first configured range containing the month, else null."""
    ym = _col(year_month)
    out = None
    for label, lo, hi in ranges:
        cond = ym.between(F.lit(lo), F.lit(hi))
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out
