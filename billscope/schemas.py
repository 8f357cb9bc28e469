"""Explicit schemas of the landed tables and of the CRM response body.

Reading with a declared schema keeps types stable when a file lacks a field
and lets the Parquet reader prune nested columns.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType, BooleanType, DecimalType, IntegerType, LongType, StringType,
    StructField, StructType, TimestampType,
)

AMOUNT = DecimalType(18, 2)


def _s(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


BILLS = _s(
    ("_id", StringType()),
    ("number", StringType()),
    ("type", StringType()),
    ("societyId", StringType()),
    ("createdAt", TimestampType()),
    ("updatedAt", TimestampType()),
    ("price", _s(("amount", AMOUNT), ("currency", StringType()))),
    ("landedAt", TimestampType()),
)

SUBSCRIPTION = _s(("name", StringType()), ("price", _s(("amount", AMOUNT))))

SETTINGS = _s(
    ("subscriptions", ArrayType(SUBSCRIPTION)),
    ("flight", _s(("bluebizz", StringType()),
                  ("sabre", _s(("vendor", ArrayType(StringType())))))),
    ("hotel", _s(("SAB", ArrayType(StringType())))),
    ("config", _s(("ssoConnect", BooleanType()))),
    ("amex", _s(("cardHolderName", StringType()))),
)

EMBEDDED_BILLING = _s(
    ("_id", StringType()),
    ("raison", StringType()),
    ("address", _s(("label", StringType()))),
    ("service", StringType()),
    ("mandatId", StringType()),
    ("status", StringType()),
)

SOCIETIES = _s(
    ("_id", StringType()),
    ("id", StringType()),
    ("name", StringType()),
    ("status", IntegerType()),
    ("createdAt", TimestampType()),
    ("updatedAt", TimestampType()),
    ("sub_price", StringType()),
    ("fceCode", StringType()),
    ("salesName", StringType()),
    ("fullVoucher", BooleanType()),
    ("corporateCodes", ArrayType(StringType())),
    ("settings", SETTINGS),
    ("billings", ArrayType(EMBEDDED_BILLING)),
)

BILLINGS = _s(
    ("_id", StringType()),
    ("companyId", StringType()),
    ("status", StringType()),
    ("raison", StringType()),
    ("address", _s(("label", StringType()))),
    ("service", StringType()),
    ("mandatId", StringType()),
    ("createdAt", TimestampType()),
)

SOCIETY_ITEMS = _s(
    ("_id", StringType()),
    ("society", _s(("_id", StringType()))),
    ("kind", StringType()),
    ("label", StringType()),
    ("createdAt", TimestampType()),
)

CRM_RESPONSES = _s(
    ("response_id", LongType()),
    ("run_at", TimestampType()),
    ("fetched_at", TimestampType()),
    ("start", IntegerType()),
    ("status_code", IntegerType()),
    ("body", StringType()),
)

#: One organisation in a CRM response.  Option codes and dates are read as
#: text, exactly as they appear in the JSON; ``id`` values are integers.
CRM_ORG = _s(
    ("id", LongType()),
    ("name", StringType()),
    ("cf_society", StringType()),
    ("cf_status", StringType()),
    ("cf_golive", StringType()),
    ("cf_signature", StringType()),
    ("cf_contract_end", StringType()),
    ("cf_awarded", StringType()),
    ("cf_churn", StringType()),
    ("cf_manager", _s(("id", LongType()), ("name", StringType()),
                      ("active_flag", BooleanType()))),
    ("add_time", StringType()),
    ("update_time", StringType()),
)

CRM_BODY = _s(
    ("success", BooleanType()),
    ("data", ArrayType(CRM_ORG)),
    ("additional_data", _s(("pagination", _s(
        ("start", LongType()), ("limit", LongType()),
        ("more_items_in_collection", BooleanType()),
        ("next_start", LongType()))))),
    ("error", StringType()),
    ("errorCode", LongType()),
)

TABLES = {
    "bills": BILLS,
    "societies": SOCIETIES,
    "billings": BILLINGS,
    "society_items": SOCIETY_ITEMS,
    "crm_responses": CRM_RESPONSES,
}
