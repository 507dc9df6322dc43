"""Declared schemas of the exported collections and hand-kept files.

Every field is nullable: a document store lets any field be absent, and a scan
with an explicit schema turns an absent field into a null instead of failing.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(18, 2)


def _struct(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


ADDRESS = _struct(("label", StringType()))

BILLS = _struct(
    ("_id", StringType()),
    ("billingId", StringType()),
    ("type", StringType()),
    ("createdAt", TimestampType()),
    ("updatedAt", TimestampType()),
    ("price", _struct(("amount", MONEY))),
)

BILLINGS = _struct(
    ("_id", StringType()),
    ("id", StringType()),
    ("companyId", StringType()),
    ("raison", StringType()),
    ("address", ADDRESS),
    ("status", StringType()),
    ("createdAt", TimestampType()),
)

EMBEDDED_ENTITY = _struct(
    ("_id", StringType()),
    ("raison", StringType()),
    ("address", ADDRESS),
    ("service", StringType()),
    ("mandatId", StringType()),
    ("status", StringType()),
)

SOCIETY_SETTINGS = _struct(
    (
        "subscriptions",
        ArrayType(_struct(("name", StringType()), ("price", _struct(("amount", MONEY))))),
    ),
    (
        "flight",
        _struct(
            ("bluebizz", StringType()),
            (
                "sabre",
                ArrayType(
                    _struct(("vendor", StringType()), ("type", StringType()), ("value", StringType()))
                ),
            ),
        ),
    ),
    ("hotel", _struct(("SAB", StringType()))),
    ("config", _struct(("ssoConnect", BooleanType()))),
    ("amex", _struct(("cardHolderName", StringType()))),
)

SOCIETIES = _struct(
    ("_id", StringType()),
    ("id", StringType()),
    ("name", StringType()),
    ("status", IntegerType()),
    ("sub_price", MONEY),
    ("fceCode", StringType()),
    ("salesName", StringType()),
    ("createdAt", TimestampType()),
    ("fullVoucher", BooleanType()),
    ("corporateCodes", MapType(StringType(), StringType())),
    ("settings", SOCIETY_SETTINGS),
    ("billings", ArrayType(EMBEDDED_ENTITY)),
)

SOCIETY_ITEMS = _struct(
    ("item_id", LongType()),
    ("society", _struct(("_id", StringType()))),
    ("kind", StringType()),
    ("createdAt", TimestampType()),
)

CRM_PAGES = _struct(
    ("page_id", LongType()),
    ("fetched_at", TimestampType()),
    ("data", ArrayType(MapType(StringType(), StringType()))),
)

LEDGER = _struct(
    ("raison", StringType()),
    ("year_month", DateType()),
    ("month", IntegerType()),
    ("year", IntegerType()),
    ("billingId", StringType()),
    ("range", StringType()),
    ("societyName", StringType()),
    ("companyId", StringType()),
    ("totalAmount", MONEY),
    ("count", LongType()),
    ("month_labels", StringType()),
)

WARNING_REPORT = _struct(
    ("societyName", StringType()),
    ("fy_2022_2023", StringType()),
    ("fy_2023_2024", StringType()),
    ("fy_2024_2025", StringType()),
)

TABLES = {
    "bills": BILLS,
    "billings": BILLINGS,
    "societies": SOCIETIES,
    "society_items": SOCIETY_ITEMS,
    "crm_pages": CRM_PAGES,
    "consumption_history": LEDGER,
    "warning_report": WARNING_REPORT,
}

LEDGER_COLUMNS = tuple(LEDGER.fieldNames())

# The ledger key: one row per combination, compared as stored, nulls equal.
LEDGER_KEY = (
    "raison",
    "year_month",
    "month",
    "year",
    "billingId",
    "range",
    "societyName",
    "companyId",
)
