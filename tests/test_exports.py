"""Lines of document exports: what is read, and what is set aside."""

from datetime import datetime, timezone
from decimal import Decimal

from billscope import schemas
from billscope.sources.exports import load_exports, parse_export

# Deliberately corrupted lines, made up for this test.
UNREADABLE = [
    "", "null", "[]", "5", '{"_id":{"$oid":"a"}', '{"_id":{"$oid":"a"}} x', '{"_id":{"$oid":"a"}}{"_id":{"$oid":"b"}}', '{"_id":{"$oid":"a"}}],[{}',
    "{'_id':'a'}", '{"number":"1"}', '{"_id":null}', '{"_id":{"$oid":null}}', '{"_id":{"$oid":"a"},"createdAt":{"$date":"2024-02-30T00:00:00Z"}}',
    '{"_id":{"$oid":"a"},"createdAt":{"$date":{"$numberLong":"99999999999999999999"}}}', '{"_id":{"$oid":"a"},"createdAt":"yesterday"}',
    '{"_id":{"$oid":"a"},"price":{"amount":{"$numberDecimal":"NaN"}}}', '{"_id":{"$oid":"a"},"price":{"amount":{"$numberDecimal":"1.005"}}}',
    '{"_id":{"$oid":"a"},"price":{"amount":{"$numberDecimal":"12345678901234567.00"}}}', '{"_id":{"$oid":"a"},"price":7}',
]


def test_lines_are_read_or_set_aside(spark):
    good = [
        '{"unknown":[1,{"x":2}],"price":{"currency":" EUR\\n","amount":{"$numberDecimal":"-12.50"}},"_id":{"$oid":"A1"},"number":null}\r',
        '{"_id":{"$oid":"b"},"price":{},"createdAt":{"$date":"2024-02-29T23:59:59.123456Z"},"landedAt":{"$date":{"$numberLong":"-1"}}}',
        '{"_id":{"$oid":"c"},"price":null,"type":"e\\u0301 \U0001f600","updatedAt":{"$date":"2024-01-01T01:00:00+0100"},"societyId":"{\\"$oid\\":1}"}',
        '{"_id":{"$oid":"d"},"price":{"amount":{"$numberDecimal":"1E+3"}},"updatedAt":{"$date":"2024-01-01T00:00:00"}}',
    ]
    lines = spark.createDataFrame([(x,) for x in good + UNREADABLE], "value string")
    rows, unreadable = parse_export(lines, schemas.BILLS)
    assert rows.schema == schemas.BILLS
    found = {r["_id"]: r for r in rows.collect()}
    assert sorted(r.value for r in unreadable.collect()) == sorted(UNREADABLE)
    assert set(found) == {"A1", "b", "c", "d"}
    assert found["A1"].price == (Decimal("-12.50"), " EUR\n") and found["A1"].number is None
    assert found["b"].price == (None, None) and found["c"].price is None and found["d"].price.amount == 1000

    def utc(name, key):
        return found[key][name].astimezone(timezone.utc)

    assert utc("createdAt", "b") == datetime(2024, 2, 29, 23, 59, 59, 123456, timezone.utc)
    assert utc("landedAt", "b") == datetime(1969, 12, 31, 23, 59, 59, 999000, timezone.utc)
    assert utc("updatedAt", "c") == utc("updatedAt", "d") == datetime(2024, 1, 1, tzinfo=timezone.utc)
    assert found["c"].type == "é \U0001f600" and found["c"].societyId == '{"$oid":1}'


def test_nested_documents_are_loaded_and_bad_lines_kept(spark, scratch):
    account = ('{"_id":{"$oid":"s1"},"status":{"$numberInt":"1"},"fullVoucher":true,"corporateCodes":["a",null],'
               '"settings":{"subscriptions":[{"name":"P","price":{"amount":9.5}},null,{}]},"billings":[{"_id":{"$oid":"b1"}}]}')
    wrong = '{"_id":{"$oid":"s2"},"settings":{"subscriptions":[{"price":{"amount":{"$numberDecimal":"x"}}}]}}'
    spark.createDataFrame([(account,), (wrong,), ("torn",)], "value string").write.text(f"{scratch}/in")
    report = load_exports(spark, {"societies": f"{scratch}/in"}, f"{scratch}/out").first()
    assert tuple(report) == ("societies", 1, 2)
    row = spark.read.parquet(f"{scratch}/out/societies.parquet").first()
    assert (row.status, row.fullVoucher, row.corporateCodes, row.billings[0]["_id"]) == (1, True, ["a", None], "b1")
    assert row.settings.subscriptions == [("P", (Decimal("9.50"),)), None, (None, None)]
    assert {r.value for r in spark.read.parquet(f"{scratch}/out/societies_unreadable.parquet").collect()} == {wrong, "torn"}


def test_no_filter_reads_the_fields_again(spark):
    lines = spark.createDataFrame([('{"_id":{"$oid":"a"}}',), ("torn",)], "value string")
    for part in parse_export(lines, schemas.BILLS):
        plan = part._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("parseJson") == 1 and "Filter" not in plan
        assert part.count() == 1
