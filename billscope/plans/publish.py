"""Publishing the reports as named flat tables in two destinations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from billscope.functions import object_id_key
from billscope.plans.merged import publishable_table
from billscope.sinks.tables import publish_tables, store_table, write_csv_table, write_table
from billscope.sources.csv import CSV_OPTIONS

MAIN, ENTITIES = "main", "entities"
#: Published tables that hold rows of single accounts.
ACCOUNT_TABLES = ("conso_updated", "tarif_nego", "warning", "entities")


def blank_nulls(df: DataFrame) -> DataFrame:
    """Text columns with null replaced by ''."""
    return df.select(*[
        F.coalesce(F.col(f"`{f.name}`"), F.lit("")).alias(f.name)
        if f.dataType.simpleString() == "string" else F.col(f"`{f.name}`")
        for f in df.schema.fields])


def workbook_tables(merged: DataFrame, rates: DataFrame, alerts: DataFrame,
                    entities: DataFrame, inactive: DataFrame) -> dict[str, dict[str, DataFrame]]:
    """The tables of each destination, already in their published form."""
    return {
        MAIN: {
            "conso_updated": publishable_table(merged),
            "tarif_nego": publishable_table(rates),
            "warning": publishable_table(alerts),
            "entities": publishable_table(entities),
            "entities_unactive": publishable_table(inactive),
        },
        ENTITIES: {
            "Entities_Unactive": inactive,
            "Entities_Active": blank_nulls(entities),
        },
    }


def publish_workbooks(spark: SparkSession, out_root: str, merged: DataFrame, rates: DataFrame,
                      alerts: DataFrame, entities: DataFrame, inactive: DataFrame) -> DataFrame:
    """Publish the reports under ``out_root/<workbook>/<table>`` (each
    destination in its own folder, since two table names differ only in
    case) and return rows, columns and cells written per table."""
    tables = workbook_tables(merged, rates, alerts, entities, inactive)
    root = out_root.rstrip("/")
    return publish_tables(spark, {wb: (f"{root}/{wb}", t) for wb, t in tables.items()})


def account_managers(societies: DataFrame, portfolio: DataFrame) -> DataFrame:
    """Every account with each CRM manager of an organisation that names it; accounts
    without one have the manager null."""
    links = portfolio.where("account <> ''").select(
        object_id_key("societyId").alias("societyId"), F.col("account").alias("manager")).distinct()
    return societies.select(F.col("_id").alias("societyId")).distinct().join(links, "societyId", "left")


def workbook_folder(manager: str) -> F.Column:
    """A folder name for a manager: readable, and different for different names."""
    readable = F.substring(F.regexp_replace(F.lower(manager), "[^a-z0-9]+", "-"), 1, 40)
    return F.coalesce(F.concat(readable, F.lit("-"), F.substring(F.sha2(manager, 256), 1, 12)), F.lit("none"))


def publish_manager_workbooks(spark: SparkSession, out_root: str, tables: dict[str, DataFrame], managers: DataFrame) -> DataFrame:
    """Give every manager the rows of their own accounts and return, per manager and
    table, its ``rows`` and the ``accounts`` in them.

    ``tables`` have a ``societyId``; ``managers`` is :func:`account_managers`.  A manager's
    part of a table is in ``out_root/<table>/workbook=<folder>``, with just a header if
    there are no rows; ``out_root/managers`` names each manager's folder.  A table is
    written for all managers at once and replaces the earlier one, former managers'
    parts included.
    """
    root = out_root.rstrip("/")
    managers = store_table(managers.withColumn("workbook", workbook_folder("manager")), "managers")
    write_table(managers.select("manager", "workbook").distinct(), f"{root}/managers")
    counts = []
    for name, df in tables.items():
        df = store_table(df, name)
        # Even files: the accounts without a manager may be most of them.
        df.join(managers.select("societyId", "workbook"), "societyId").select(*df.columns, "workbook").hint("rebalance", "workbook") \
            .write.mode("overwrite").options(**CSV_OPTIONS).partitionBy("workbook").csv(f"{root}/{name}")
        per_account = df.groupBy("societyId").agg(F.count(F.lit(1)).alias("n"))
        count = store_table(managers.join(per_account, "societyId", "left").groupBy("manager", "workbook").agg(
            F.coalesce(F.sum("n"), F.lit(0)).alias("rows"), F.count("n").alias("accounts")).withColumn("name", F.lit(name)), "counts")
        # At most one row per manager.
        for without in count.where("rows = 0").select("workbook").collect():
            write_csv_table(spark.createDataFrame([], df.schema), f"{root}/{name}/workbook={without.workbook}")
        counts.append(count.select("manager", "name", "rows", "accounts"))
    report = counts[0]
    for count in counts[1:]:
        report = report.unionByName(count)
    return report
