"""Unicode name folding, the one text rule Spark has no built-in for."""

from __future__ import annotations

import re
import sys
import unicodedata

import pandas as pd
from pyspark.sql import Column, functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType
from pyspark import cloudpickle

# Ship this module's code with the function itself, so executors need not
# have the package installed to run it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SPACE = re.compile(r"\s+")


def fold_name_text(name: str | None, collapse_spaces: bool = True) -> str | None:
    """NFC, case-folded, outer space trimmed and (by default) inner white
    space collapsed; None for null or empty results."""
    if name is None:
        return None
    folded = unicodedata.normalize("NFC", name).casefold()
    if collapse_spaces:
        folded = _SPACE.sub(" ", folded)
    folded = folded.strip()
    return folded or None


@pandas_udf(StringType())
def _fold(names: pd.Series) -> pd.Series:
    return names.map(fold_name_text, na_action="ignore")


@pandas_udf(StringType())
def _fold_keep_spaces(names: pd.Series) -> pd.Series:
    return names.map(lambda n: fold_name_text(n, collapse_spaces=False), na_action="ignore")


def folded_name(c: Column | str, collapse_spaces: bool = True) -> Column:
    """Name in matching form (Arrow-batched, vectorised over each batch)."""
    c = F.col(c) if isinstance(c, str) else c
    return _fold(c) if collapse_spaces else _fold_keep_spaces(c)
