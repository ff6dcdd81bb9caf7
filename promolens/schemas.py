"""Declared schemas of the tables the library reads.

Reading with a declared schema skips inference (an extra pass over JSON, a
footer merge over Parquet) and pins the types every operator relies on:
money is ``decimal(18,2)``, times are ``timestamp_ntz`` (microseconds, no
time zone).
"""

from pyspark.sql.types import (
    ArrayType, DateType, DecimalType, DoubleType, IntegerType, LongType,
    StringType, StructField, StructType, TimestampNTZType,
)

MONEY = DecimalType(18, 2)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# The six offer fields of a catalogue record, in the order they appear in a
# JSON Lines catalogue file.
OFFER_JSON = _schema(
    ("reward", LongType()),
    ("channels", ArrayType(StringType())),
    ("difficulty", LongType()),
    ("duration", DoubleType()),
    ("offer_type", StringType()),
    ("id", StringType()),
)

OFFER_CATALOG = _schema(
    ("id", StringType()),
    ("offer_type", StringType()),
    ("reward", LongType()),
    ("difficulty", LongType()),
    ("duration", DoubleType()),
    ("channels", ArrayType(StringType())),
)

OFFER_FEED = _schema(
    ("feed_id", LongType()),
    ("source_file", StringType()),
    ("received_at", TimestampNTZType()),
    ("raw", StringType()),
)

STORES = _schema(
    ("store_id", LongType()),
    ("region", StringType()),
    ("city", StringType()),
    ("store_format", StringType()),
    ("opened_on", DateType()),
    ("closed_on", DateType()),
)

MEMBERS = _schema(
    ("member_id", LongType()),
    ("joined_on", DateType()),
    ("birth_year", IntegerType()),
    ("gender", StringType()),
    ("income", DoubleType()),
    ("home_store_id", LongType()),
    ("tier", StringType()),
    ("email", StringType()),
)

PROFILE_UPDATES = _schema(
    ("update_id", LongType()),
    ("member_id", LongType()),
    ("updated_at", TimestampNTZType()),
    ("logged_at", TimestampNTZType()),
    ("op", StringType()),
    ("tier", StringType()),
    ("income", DoubleType()),
    ("home_store_id", LongType()),
    ("email", StringType()),
)

OFFER_SENDS = _schema(
    ("send_id", LongType()),
    ("member_id", LongType()),
    ("offer_id", StringType()),
    ("channel", StringType()),
    ("sent_at", TimestampNTZType()),
    ("logged_at", TimestampNTZType()),
)

OFFER_VIEWS = _schema(
    ("view_id", LongType()),
    ("member_id", LongType()),
    ("offer_id", StringType()),
    ("channel", StringType()),
    ("viewed_at", TimestampNTZType()),
)

PURCHASE_LOG = _schema(
    ("purchase_id", LongType()),
    ("member_id", LongType()),
    ("store_id", LongType()),
    ("channel", StringType()),
    ("ts", TimestampNTZType()),
    ("amount", MONEY),
    ("logged_at", TimestampNTZType()),
)

TABLES = {
    "offer_catalog": OFFER_CATALOG,
    "offer_feed": OFFER_FEED,
    "stores": STORES,
    "members": MEMBERS,
    "profile_updates": PROFILE_UPDATES,
    "offer_sends": OFFER_SENDS,
    "offer_views": OFFER_VIEWS,
    "purchase_log": PURCHASE_LOG,
}
