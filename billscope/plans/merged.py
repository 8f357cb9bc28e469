"""The merged report and its spreadsheet-ready form."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from billscope.functions.output import as_sheet_text, coerce_number

#: Columns kept numeric (as doubles) in the spreadsheet form.
NUMERIC_SHEET_COLUMNS = ("sub_price", "fy_2022_2023", "fy_2023_2024", "fy_2024_2025")


def with_master_names(merged: DataFrame, master: DataFrame) -> DataFrame:
    """The merged report with the account master's names in ``societyName``, the
    column that is published, in place of the CRM's."""
    names = master.select("societyId", F.col("societyName").alias("_name"))
    return merged.join(names, "societyId", "left").withColumn("societyName", F.col("_name")).select(*merged.columns)


def merged_report(consumption: DataFrame, base: DataFrame, portfolio: DataFrame) -> DataFrame:
    """Consumption report left-joined to the account extract, then to the CRM
    portfolio, on the account id as text.  A CRM id carried by several
    organisations multiplies the row.  Clashing name columns become
    ``societyName_x`` (consumption) and ``societyName_y`` (account extract)."""
    c = consumption.withColumnRenamed("societyName", "societyName_x")
    b = base.withColumnRenamed("societyName", "societyName_y")
    b_cols = [x for x in b.columns if x != "societyId"]
    p_cols = [x for x in portfolio.columns if x != "societyId"]
    out = c.join(b, "societyId", "left").join(portfolio, "societyId", "left")
    c_cols = consumption.columns
    ordered = ["societyName_x" if x == "societyName" else x for x in c_cols]
    return out.select(*ordered, *b_cols, *p_cols)


def first_of_each_name(df: DataFrame) -> DataFrame:
    """``df`` with the first of its columns that share a name."""
    if len(set(df.columns)) == len(df.columns):
        return df
    by_place = df.toDF(*(f"c{i}" for i in range(len(df.columns))))
    return by_place.select(*(F.col(f"c{df.columns.index(name)}").alias(name) for name in dict.fromkeys(df.columns)))


def publishable_table(df: DataFrame, numeric: tuple[str, ...] = NUMERIC_SHEET_COLUMNS) -> DataFrame:
    """Flat all-text table for a spreadsheet: columns ending in ``_x`` or
    ``_y`` are dropped; ``numeric`` columns become doubles (null when not a
    plain number); every other column becomes text with '' for null.  Of columns
    that share a name, the first is published."""
    df, out = first_of_each_name(df), []
    for field in df.schema.fields:
        name = field.name
        if name.endswith("_x") or name.endswith("_y"):
            continue
        c = F.col(f"`{name}`")
        if name in numeric:
            out.append(coerce_number(c, field.dataType).alias(name))
        else:
            out.append(as_sheet_text(c, field.dataType).alias(name))
    return df.select(*out)


def first_rows(df: DataFrame, leading: list[str], n: int = 5) -> DataFrame:
    """First ``n`` rows ordered by ``leading`` then every other column, nulls
    last, with their position.  A top-k, not a full sort."""
    rest = [c for c in df.columns if c not in leading]
    order = [F.col(f"`{c}`").asc_nulls_last() for c in leading + rest]
    top = df.orderBy(*order).limit(n)
    pos = F.row_number().over(Window.orderBy(*order)).alias("position")
    return top.select(pos, *[F.col(f"`{c}`") for c in df.columns])


def merged_report_preview(merged: DataFrame, n: int = 5) -> DataFrame:
    """First rows of the merged report in report order."""
    return first_rows(merged, ["societyName_x", "mois", "societyId", "yearMonth"], n)


def merged_report_sql(consumption_sql: str, base_sql: str, portfolio_sql: str) -> str:
    """DuckDB statement of the merged report from the statements of its parts."""
    return f"""
WITH c AS ({consumption_sql}), b AS ({base_sql}), p AS ({portfolio_sql})
SELECT c.societyName AS societyName_x, c.societyId, c.mois, c.yearMonth, c.fy_2022_2023, c.fy_2023_2024,
  c.fy_2024_2025, c.warning, c.range, b.id, b.societyName AS societyName_y, b.status, b.sub_price, b.fceCode,
  b.createdAt, b.salesName, b.fullVoucher, b.pack_name, b.pack_price, b.bluebizz, b.ssoConnect,
  p.societyName, p.company_status, p.company_golive, p.signature, p.fin_contrat, p.awarde, p.account, p.churn
FROM c LEFT JOIN b ON b.societyId = c.societyId LEFT JOIN p ON p.societyId = c.societyId
"""
