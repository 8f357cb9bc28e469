"""JSON exports of the document store, one document a line.

Ids, times and amounts are wrapped: ``{"$oid": text}``, ``{"$date": ISO text}`` or
``{"$date": {"$numberLong": milliseconds}}``, ``{"$numberDecimal": text}``.  Lines
are parsed once into variants, from which each column of the table's schema is read;
fields may come in any order, be missing or null, and unknown ones are ignored.

A line is unreadable if it isn't one JSON object, has no ``_id``, or holds a value
that its column can't take without a change, such as an impossible date or an amount
with three decimals.  Such lines give no row and are kept apart as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import ArrayType, DataType, DecimalType, StringType, StructType, TimestampType

from billscope import schemas
from billscope.sources.tables import table_path

_ISO = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:?[0-9]{2})?\z"
#: Milliseconds from the start of year 1 to the end of year 9999.
_TIMES = (-62_135_596_800_000, 253_402_300_799_999)


def _field(v: Column, name: str, kind: str = "variant") -> Column:
    return F.try_variant_get(v, f'$["{name}"]', kind)


def _present(v: Column) -> Column:
    return v.isNotNull() & ~F.is_variant_null(v)


def _time(v: Column) -> Column:
    """An instant from ISO text, in UTC unless it names an offset, or milliseconds."""
    text = _field(v, "$date", "string")
    zone = F.when(text.rlike(r"T.*[+-][0-9:]+\z"), F.lit("")).otherwise(F.lit("Z"))
    iso = F.when(text.endswith("Z"), text).otherwise(F.concat(F.regexp_replace(text, r"([+-][0-9]{2})([0-9]{2})\z", "$1:$2"), zone))
    millis = F.coalesce(_field(_field(v, "$date"), "$numberLong", "string"), text).try_cast("long")
    return F.when(text.rlike(_ISO), iso.try_cast("timestamp")).when(millis.between(*_TIMES), F.timestamp_millis(millis))


def _number(v: Column, dtype: DataType) -> Column:
    """A number, wrapped or plain; null if the column's type would change it."""
    wrapped = [_field(v, f"$number{kind}", "string") for kind in ("Decimal", "Long", "Int", "Double")]
    text = F.coalesce(*wrapped, F.try_variant_get(v, "$", "string"))
    value = text.try_cast(dtype)
    return F.when(value == text.try_cast("decimal(38,18)"), value)


def _read(v: Column, dtype: DataType) -> tuple[Column, Column]:
    """The value of ``v`` as ``dtype``, and whether it holds one that doesn't fit."""
    if isinstance(dtype, StructType):
        parts = {f.name: _read(_field(v, f.name), f.dataType) for f in dtype.fields}
        wrong = F.try_variant_get(v, "$", "map<string,variant>").isNull()
        for _, bad in parts.values():
            wrong = wrong | bad
        return F.when(_present(v), F.struct(*(c.alias(name) for name, (c, _) in parts.items()))), _present(v) & wrong
    if isinstance(dtype, ArrayType):
        items = F.try_variant_get(v, "$", "array<variant>")
        return F.transform(items, lambda x: _read(x, dtype.elementType)[0]), \
            _present(v) & F.coalesce(F.exists(items, lambda x: _read(x, dtype.elementType)[1]), F.lit(True))
    if isinstance(dtype, StringType):
        return F.when(_field(v, "$oid").isNotNull(), _field(v, "$oid", "string")).otherwise(F.try_variant_get(v, "$", "string")), F.lit(False)
    if isinstance(dtype, TimestampType):
        value = _time(v)
    elif isinstance(dtype, DecimalType) or dtype.simpleString() == "int":
        value = _number(v, dtype)
    else:
        value = F.try_variant_get(v, "$", dtype.simpleString())
    return value, _present(v) & value.isNull()


def parse_export(lines: DataFrame, schema: StructType) -> tuple[DataFrame, DataFrame]:
    """Rows of ``schema`` from the lines (column ``value``) of an export, and the
    unreadable lines (``value``)."""
    # The mark proves that nothing follows the document on its line.
    whole = F.try_parse_json(F.concat(F.lit("["), F.col("value"), F.lit(',"end"]')))
    document = F.when(F.try_variant_get("whole", "$[1]", "string") == "end", F.try_variant_get("whole", "$[0]", "variant"))
    fields = [_read(_field(F.col("document"), f.name), f.dataType) for f in schema.fields]
    read = lines.select("value", whole.alias("whole")).select("value", document.alias("document")).select(
        "value", *(c.alias(f"field{i}") for i, (c, _) in enumerate(fields)), *(bad.alias(f"wrong{i}") for i, (_, bad) in enumerate(fields)))
    usable = F.col(f"field{schema.names.index('_id')}").isNotNull()
    for i in range(len(fields)):
        usable = usable & ~F.col(f"wrong{i}")
    usable = F.coalesce(usable, F.lit(False))
    # Lists of one or no row instead of a filter, which Spark would move ahead of the
    # reading, so that every field is read again for it.
    row = F.struct(*(F.col(f"field{i}").alias(name) for i, name in enumerate(schema.names)))
    return read.select(F.inline(F.when(usable, F.array(row)))), \
        read.select(F.explode(F.when(~usable, F.array("value"))).alias("value"))


def read_export(spark: SparkSession, path: str, name: str) -> tuple[DataFrame, DataFrame]:
    """Rows of landed table ``name`` from an export file or folder at ``path``, and
    the lines that can't be read."""
    return parse_export(spark.read.option("lineSep", "\n").text(path), schemas.TABLES[name])


def load_exports(spark: SparkSession, exports: dict[str, str], out_root: str) -> DataFrame:
    """Load exports (table name to path) as the landed tables under ``out_root`` that
    the reports read.  Unreadable lines go to ``<name>_unreadable`` beside them.
    Returns ``name``, ``rows`` and ``unreadable`` lines per table."""
    from billscope.sinks.tables import write_table

    report = []
    for name, path in exports.items():
        rows, unreadable = read_export(spark, path, name)
        report.append((name, write_table(rows, table_path(out_root, name)),
                       write_table(unreadable, table_path(out_root, f"{name}_unreadable"))))
    return spark.createDataFrame(report, "name string, rows long, unreadable long")
