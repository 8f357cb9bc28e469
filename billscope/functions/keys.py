"""Document ids: 24 hexadecimal digits, compared in lower case."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

OBJECT_ID_PATTERN = r"^[0-9a-fA-F]{24}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_object_id(c: Column | str) -> Column:
    """True when the value is exactly 24 hex digits (either case), null on null."""
    return _col(c).rlike(OBJECT_ID_PATTERN)


def object_id_key(c: Column | str) -> Column:
    """Lower-cased id when the text is a well-formed id, else null.

    No trimming: a value with a space or any other character is not an id.
    """
    c = _col(c)
    return F.when(is_object_id(c), F.lower(c))
