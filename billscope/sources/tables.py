"""Typed scans of the landed Parquet tables.

Each reader declares the table's full schema; Catalyst then prunes the scan to
the columns (and nested fields) a report actually uses and pushes its filters
into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from billscope import schemas


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under a folder of landed tables."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read landed table ``name`` from ``root`` with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(root, name))


def read_bills(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "bills")


def read_societies(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "societies")


def read_billings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "billings")


def read_society_items(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "society_items")


def read_crm_responses(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "crm_responses")
