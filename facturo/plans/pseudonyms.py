"""Copies of the company and CRM data without people's names and e-mail addresses.

Every personal text is replaced by its HMAC-SHA256 under a secret key. Equal texts get
equal substitutes wherever they stand, so reports that group or join by them give the
same figures, and nobody without the key can find a person by hashing names.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from facturo.sources.tables import free_version, publish_version, table_path

_BLOCK_BYTES = 64  # of SHA-256, as HMAC pads its key

ACCOUNT_FIELD = "cf_account"
ACCOUNT_MEMBERS = ("name", "email")


def substitute(text: Column, secret: bytes) -> Column:
    """HMAC-SHA256 of the text in hexadecimal digits; null and empty texts stay as they are."""
    key = (hashlib.sha256(secret).digest() if len(secret) > _BLOCK_BYTES else secret).ljust(_BLOCK_BYTES, b"\0")
    inner, outer = (F.lit(bytearray(byte ^ pad for byte in key)) for pad in (0x36, 0x5C))
    digest = F.sha2(F.concat(inner, F.encode(text, "UTF-8")), 256)
    return F.when(text != "", F.sha2(F.concat(outer, F.unhex(digest)), 256)).otherwise(text)


def pseudonymised_companies(societies: DataFrame, secret: bytes) -> DataFrame:
    """Companies with substitutes for the salesperson and the card holder; all else unchanged."""
    holder = substitute(F.col("settings.amex.cardHolderName"), secret)
    return societies.withColumns(
        {
            "salesName": substitute(F.col("salesName"), secret),
            "settings": F.col("settings").withField("amex.cardHolderName", holder),
        }
    )


def _account(text: Column) -> Column:
    """Members of the JSON object in ``text``, each of its own type; null if there is no object."""
    return F.from_json(F.when(text.rlike(r"\}\s*\z"), text), "map<string,variant>")


def _is_personal(member: Column, value: Column) -> Column:
    return member.isin(*ACCOUNT_MEMBERS) & (F.schema_of_variant(value) == "STRING") & (value.cast("string") != "")


def pseudonymised_crm(crm_pages: DataFrame, secret: bytes) -> DataFrame:
    """CRM pages with substitutes for the account owner's name and e-mail address.

    Other members of the account object keep their values. Account text that is no
    JSON object could hold a name anywhere and becomes null; empty text stays.
    """

    def hidden(account: Column) -> Column:
        members = F.transform_values(
            _account(account),
            lambda member, value: F.when(
                _is_personal(member, value), substitute(value.cast("string"), secret).cast("variant")
            ).otherwise(value),
        )
        return F.when(account == "", account).otherwise(F.to_json(members))

    def record(fields: Column) -> Column:
        return F.transform_values(fields, lambda k, v: F.when(k == ACCOUNT_FIELD, hidden(v)).otherwise(v))

    return crm_pages.withColumn("data", F.transform("data", record))


def substitutes(societies: DataFrame, crm_pages: DataFrame, secret: bytes) -> DataFrame:
    """One row for each personal value: its ``field``, the ``record`` that has it and its ``substitute``."""
    of_companies = societies.select(
        F.explode(
            F.array(
                F.struct(F.lit("salesName").alias("field"), F.col("salesName").alias("text")),
                F.struct(F.lit("cardHolderName").alias("field"), F.col("settings.amex.cardHolderName").alias("text")),
            )
        ).alias("value"),
        F.col("_id").alias("record"),
    )
    accounts = crm_pages.select("page_id", F.posexplode("data").alias("position", "fields")).select(
        F.concat_ws("/", "page_id", "position").alias("record"),
        _account(F.try_element_at("fields", F.lit(ACCOUNT_FIELD))).alias("account"),
    )
    members = F.map_filter("account", _is_personal)
    of_accounts = accounts.select("record", F.explode(members).alias("member", "text")).select(
        F.struct(F.concat(F.lit("account_"), "member").alias("field"), F.col("text").cast("string").alias("text")).alias(
            "value"
        ),
        "record",
    )
    return (
        of_companies.unionByName(of_accounts)
        .where(F.col("value.text") != "")
        .select("value.field", "record", substitute(F.col("value.text"), secret).alias("substitute"))
    )


def write_copies(societies: DataFrame, crm_pages: DataFrame, secret: bytes, path: str) -> DataFrame:
    """Write both copies as one new version below ``path``, visible together, and return the substitutes."""
    spark = societies.sparkSession
    version = free_version(spark, path)
    copies = {"societies": pseudonymised_companies(societies, secret), "crm_pages": pseudonymised_crm(crm_pages, secret)}
    for name, copy in copies.items():
        copy.write.mode("overwrite").parquet(table_path(f"{path}/{version}", name))
    publish_version(spark, path, version)
    return substitutes(societies, crm_pages, secret)
