"""Schemas of the catalog tables and of the feeds the jobs receive."""

from pyspark.sql import types as T

CD = T.StructType(
    [
        T.StructField("asin", T.StringType()),
        T.StructField("artist", T.StringType()),
        T.StructField("label", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("low_used_price", T.DecimalType(6, 2)),
        T.StructField("low_new_price", T.DecimalType(6, 2)),
    ]
)

DISC = T.StructType(
    [
        T.StructField("cd_asin", T.StringType()),
        T.StructField("number", T.IntegerType()),
    ]
)

TRACK = T.StructType(
    [
        T.StructField("cd_asin", T.StringType()),
        T.StructField("disc_number", T.IntegerType()),
        T.StructField("title", T.StringType()),
        T.StructField("number", T.IntegerType()),
    ]
)

PRICE_FEED = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("asin", T.StringType()),
        T.StructField("new_price", T.DecimalType(12, 2)),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

DELETE_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("asin", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
    ]
)

SEARCH_PAGES = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("file_path", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

# Column widths of the catalog: CHAR(10) keys, VARCHAR(100) texts and
# DECIMAL(6,2) prices, whose largest value is 9999.99 (999999 cents).
ASIN_LENGTH = 10
TEXT_LENGTH = 100
MAX_PRICE_CENTS = 999_999
