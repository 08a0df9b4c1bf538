"""Schemas of the raw inputs and of the tables the jobs store."""

from pyspark.sql import types as T

LISTINGS = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("product", T.StringType()),
    T.StructField("branch", T.StringType()),
])

CONSUMPTION = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("product", T.StringType()),
    T.StructField("consumer", T.IntegerType()),
])

LANDING_LINES = T.StructType([
    T.StructField("file", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("value", T.StringType()),
    T.StructField("arrived_at", T.TimestampType()),
])

MEMBER_DOCS = T.StructType([
    T.StructField("file", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("doc", T.StringType()),
])

TEXT_LINES = T.StructType([
    T.StructField("file", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("value", T.StringType()),
])

BY_TABLE = {
    "listings": LISTINGS,
    "consumption": CONSUMPTION,
    "landing_lines": LANDING_LINES,
    "member_docs": MEMBER_DOCS,
    "text_lines": TEXT_LINES,
}

# Typed rows produced from delivered sales files.
SALES_ROWS = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("product", T.StringType()),
    T.StructField("consumer", T.IntegerType()),
    T.StructField("file", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
])

# Typed rows produced from delivered listing files.
LISTING_ROWS = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("product", T.StringType()),
    T.StructField("branch", T.StringType()),
    T.StructField("file", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
])

QUARANTINE = T.StructType([
    T.StructField("file", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("value", T.StringType()),
])
