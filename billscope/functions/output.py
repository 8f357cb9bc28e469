"""Conversions for flat, spreadsheet-bound tables."""

from __future__ import annotations

from pyspark.sql import Column, functions as F
from pyspark.sql.types import (
    ArrayType, BooleanType, DataType, DecimalType, NumericType, StringType,
    TimestampType, DateType,
)

from billscope.functions.dates import utc_text

#: A plain decimal number: optional sign, digits with an optional fraction,
#: optional exponent.  Anything else (thousands separators, decimal commas,
#: 'NaN', words) does not coerce.
PLAIN_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def coerce_number(c: Column, dtype: DataType) -> Column:
    """Value as a double: numbers convert, text converts only when it is a
    plain decimal number once spaces are trimmed; everything else is null."""
    if isinstance(dtype, NumericType):
        return c.cast("double")
    text = F.trim(c.cast("string"))
    return F.when(text.rlike(PLAIN_NUMBER), text.try_cast("double"))


def as_sheet_text(c: Column, dtype: DataType) -> Column:
    """Value as spreadsheet text; null becomes ''.

    Integers and decimals print in plain notation, booleans as ``True`` and
    ``False``, timestamps as ``YYYY-MM-DD HH:MM:SS+00:00`` in UTC, lists as
    ``['a', 'b']``; text is kept except that the whole value ``nan`` is blank.
    """
    if isinstance(dtype, StringType):
        out = F.when(c != F.lit("nan"), c)
    elif isinstance(dtype, BooleanType):
        out = F.when(c, F.lit("True")).when(~c, F.lit("False"))
    elif isinstance(dtype, TimestampType):
        out = F.concat(F.substring(utc_text(c), 1, 19), F.lit("+00:00"))
    elif isinstance(dtype, DateType):
        out = F.date_format(c, "yyyy-MM-dd")
    elif isinstance(dtype, DecimalType) or isinstance(dtype, NumericType):
        out = c.cast("string")
    elif isinstance(dtype, ArrayType):
        quoted = F.transform(c, lambda x: F.concat(F.lit("'"), x.cast("string"), F.lit("'")))
        out = F.concat(F.lit("["), F.array_join(quoted, ", ", "None"), F.lit("]"))
    else:
        out = F.to_json(c)
    return F.coalesce(out, F.lit(""))
