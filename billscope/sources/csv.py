"""Staged CSV tables with a header, read back with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

#: Options that make a CSV hop lossless for text: quoted multi-line values,
#: doubled-quote escaping and untrimmed spaces.  The writer leaves null as an
#: unquoted empty field and writes '' as a quoted empty field ``""``.
CSV_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}

#: On read, an unquoted empty field is turned into this Unicode
#: noncharacter, which Spark then maps to null; a quoted empty field stays
#: ''.  Text decoded from UTF-8 data does not carry noncharacters.
READ_NULL_MARKER = "\ufdd0"


def read_csv_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV folder written by :func:`billscope.sinks.write_csv_table`."""
    return (spark.read.schema(schema).options(**CSV_OPTIONS)
            .option("nullValue", READ_NULL_MARKER).csv(path))
