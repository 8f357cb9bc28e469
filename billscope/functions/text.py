"""Text clean-ups applied to account names."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

#: Account-name fix applied by the spend and extract reports: the plan prefix
#: '+Simple' is spelled out as 'Plus Simple' (plain, case-sensitive text).
PLUS_SIMPLE = ("+Simple", "Plus Simple")


def plus_simple(c: Column | str) -> Column:
    """Replace every ``+Simple`` with ``Plus Simple``; null stays null."""
    c = F.col(c) if isinstance(c, str) else c
    return F.replace(c, F.lit(PLUS_SIMPLE[0]), F.lit(PLUS_SIMPLE[1]))
