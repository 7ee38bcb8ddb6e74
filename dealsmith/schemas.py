"""Declared schemas of the deal records, landed pages and event messages.

Schemas are declared rather than inferred so that every source agrees on names and types.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

# The 25 columns of a flat deal record, in record order, with their landed types.
FLAT_DEAL_FIELDS = [
    ("id", LongType()),
    ("category", StringType()),
    ("sub_category", StringType()),
    ("title", StringType()),
    ("description", StringType()),
    ("fine_print", StringType()),
    ("number_sold", LongType()),
    ("url", StringType()),
    ("price", DoubleType()),
    ("discount_percentage", DoubleType()),
    ("provider_name", StringType()),
    ("online", BooleanType()),
    ("expires_at", StringType()),
    ("created_at", StringType()),
    ("updated_at", StringType()),
    ("merchant_id", LongType()),
    ("merchant_name", StringType()),
    ("merchant_address", StringType()),
    ("merchant_locality", StringType()),
    ("merchant_region", StringType()),
    ("merchant_postal_code", StringType()),
    ("merchant_country", StringType()),
    ("merchant_latitude", StringType()),
    ("merchant_longitude", StringType()),
    ("merchant_phone_number", StringType()),
]

FLAT_DEAL_COLUMNS = [name for name, _ in FLAT_DEAL_FIELDS]

FLAT_DEAL = StructType([StructField(n, t, True) for n, t in FLAT_DEAL_FIELDS])

# A narrow deal is the first 16 columns of the flat record.
NARROW_DEAL_COLUMNS = FLAT_DEAL_COLUMNS[:16]

# Merchant text fields of the flat record (coordinates included: they land as text).
MERCHANT_TEXT_COLUMNS = [
    "merchant_name",
    "merchant_address",
    "merchant_locality",
    "merchant_region",
    "merchant_postal_code",
    "merchant_country",
    "merchant_latitude",
    "merchant_longitude",
    "merchant_phone_number",
]

# The clean record: the flat record without the postal code, times and coordinates typed.
CLEAN_DEAL_COLUMNS = [c for c in FLAT_DEAL_COLUMNS if c != "merchant_postal_code"]

TIME_COLUMNS = ["expires_at", "created_at", "updated_at"]
COORDINATE_COLUMNS = ["merchant_latitude", "merchant_longitude"]

MERCHANT = StructType(
    [
        StructField("id", LongType()),
        StructField("name", StringType()),
        StructField("address", StringType()),
        StructField("locality", StringType()),
        StructField("region", StringType()),
        StructField("postal_code", StringType()),
        StructField("country", StringType()),
        StructField("country_code", StringType()),
        StructField("latitude", DoubleType()),
        StructField("longitude", DoubleType()),
        StructField("phone_number", StringType()),
        StructField("url", StringType()),
    ]
)

API_DEAL = StructType(
    [
        StructField("id", LongType()),
        StructField("category_slug", StringType()),
        StructField("short_title", StringType()),
        StructField("description", StringType()),
        StructField("fine_print", StringType()),
        StructField("number_sold", LongType()),
        StructField("untracked_url", StringType()),
        StructField("price", DoubleType()),
        StructField("discount_percentage", DoubleType()),
        StructField("provider_name", StringType()),
        StructField("online", BooleanType()),
        StructField("expires_at", StringType()),
        StructField("created_at", StringType()),
        StructField("updated_at", StringType()),
        StructField("merchant", MERCHANT),
    ]
)

# One landed API result page.  Each deal entry is kept as raw JSON text first so that an empty
# entry ({}), an entry without "deal" and a present deal can be told apart.
API_PAGE = StructType(
    [
        StructField("query", StructType([StructField("total", LongType())])),
        StructField("deals", ArrayType(StringType())),
    ]
)

API_ENTRY = StructType([StructField("deal", StringType())])

# A subscription message.  The time is read as text because it arrives as a number or a string.
SUBSCRIPTION = StructType(
    [
        StructField("name", StringType()),
        StructField("subscribed_to", ArrayType(StringType())),
        StructField("timestamp", StringType()),
    ]
)
