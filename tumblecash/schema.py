"""Schemas of the records this library reads and writes.

A withdrawal is the one record type of the job: a holder name, an account
number, an amount and an ATM site.  On input it is one cash withdrawal; on
output the same four fields carry one window summary (last name, account,
window total, and a location that is always null).
"""

from __future__ import annotations

from pyspark.sql import types as T

# The four wire fields of a withdrawal, in the order they are written.
WITHDRAWAL_FIELDS = ("name", "accountNumber", "amountToWithDraw", "atmLocation")

WITHDRAWAL = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("accountNumber", T.IntegerType()),
        T.StructField("amountToWithDraw", T.DoubleType()),
        T.StructField("atmLocation", T.StringType()),
    ]
)

# One record of a queue topic, in the shape Spark's queue source gives it.
QUEUE_RECORD = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# Typed, timed withdrawals: the stored backfill table.
TIMED_WITHDRAWAL = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("accountNumber", T.IntegerType()),
        T.StructField("amountToWithDraw", T.DoubleType()),
        T.StructField("atmLocation", T.StringType()),
        T.StructField("arrival_ts", T.TimestampType()),
    ]
)

TEXT_LINE = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("value", T.StringType()),
        T.StructField("arrival_ts", T.TimestampType()),
    ]
)

# Daily window summaries as kept by the upsert target.
DAILY_SUMMARY = T.StructType(
    [
        T.StructField("accountNumber", T.IntegerType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("name", T.StringType()),
        T.StructField("amountToWithDraw", T.DoubleType()),
        T.StructField("atmLocation", T.StringType()),
        T.StructField("last_seq", T.LongType()),
        T.StructField("row_count", T.LongType()),
    ]
)

# Columns of a decoded message: where it came from, when, and its fields.
DECODED_COLUMNS = (
    "topic",
    "partition",
    "offset",
    "timestamp",
    "name",
    "accountNumber",
    "amountToWithDraw",
    "atmLocation",
)

QUARANTINE_COLUMNS = ("topic", "partition", "offset", "timestamp", "value", "reason")

# Outcomes of decoding one message, in the order reasons are tested.
ACCEPTED = "accepted"
SKIPPED_NULL = "skipped_null"
REJECTION_REASONS = (
    "empty",
    "malformed",
    "not_object",
    "unknown_key",
    "wrong_type",
    "overflow",
)
OUTCOMES = (ACCEPTED, SKIPPED_NULL) + REJECTION_REASONS

# Default settings of the windowing job: topics, servers, consumer group and window size.
INPUT_TOPIC = "input-topic"
OUTPUT_TOPIC = "output-topic"
BOOTSTRAP_SERVERS = "localhost:9092"
CONSUMER_GROUP = "custom-group"
WINDOW_SECONDS = 10
DAY_SECONDS = 86400
