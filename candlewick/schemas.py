"""Column names and types shared by every layer."""

from __future__ import annotations

from pyspark.sql import types as T

PRICE = T.DecimalType(18, 8)
VOLUME = T.DecimalType(28, 8)
MOVE = T.DecimalType(19, 8)

MEASURES = ["open", "high", "low", "close", "volume"]
PRICES = ["open", "high", "low", "close"]
BAR_KEY = ["date", "asset", "market"]
PAIR = ["asset", "market"]
BAR_COLUMNS = ["date", "open", "high", "low", "close", "volume", "asset", "market"]

# Landing and bronze: one row per (date, asset, market).
BAR_SCHEMA = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("open", PRICE),
        T.StructField("high", PRICE),
        T.StructField("low", PRICE),
        T.StructField("close", PRICE),
        T.StructField("volume", VOLUME),
        T.StructField("asset", T.StringType()),
        T.StructField("market", T.StringType()),
    ]
)

# Raw API responses as they land, one row per fetch.
PAYLOAD_SCHEMA = T.StructType(
    [
        T.StructField("payload_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("requested_asset", T.StringType()),
        T.StructField("requested_market", T.StringType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

# Seed CSV lines as text, tagged with their file and line number.
SEED_LINE_SCHEMA = T.StructType(
    [
        T.StructField("seed_file", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("open", T.StringType()),
        T.StructField("high", T.StringType()),
        T.StructField("low", T.StringType()),
        T.StructField("close", T.StringType()),
        T.StructField("volume", T.StringType()),
    ]
)

# The columns of one seed CSV file, in header order.
SEED_CSV_SCHEMA = T.StructType([f for f in SEED_LINE_SCHEMA.fields if f.name not in ("seed_file", "line_no")])
SEED_HEADER = ",".join(f.name for f in SEED_CSV_SCHEMA.fields)
