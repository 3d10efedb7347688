"""Queue records in and out: a topic on a broker, or a folder of landed records.

A queue record has the fixed schema of Spark's queue source (key, value,
topic, partition, offset, timestamp, timestampType).  Both the broker and a
folder of Parquet files holding such rows are supported, for batch reads,
streaming reads and writes.  The broker path needs Spark's queue connector
package on the classpath; the folder path needs nothing extra.
"""

from __future__ import annotations

import json
import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tumblecash.schema import BOOTSTRAP_SERVERS, CONSUMER_GROUP, INPUT_TOPIC, OUTPUT_TOPIC, QUEUE_RECORD
from tumblecash.sources import fs


# First offset to read of each queue partition, by topic.
StartOffsets = dict[str, dict[int, int]]


@dataclass(frozen=True)
class QueueEndpoint:
    """Where queue records live.

    With ``path`` set, records are Parquet rows in that folder (or that one
    file); otherwise they are read from or written to ``topic`` on the
    brokers at ``servers``.
    """

    topic: str = INPUT_TOPIC
    servers: str = BOOTSTRAP_SERVERS
    path: str | None = None
    group_id: str | None = CONSUMER_GROUP

    @property
    def is_folder(self) -> bool:
        return self.path is not None


def input_endpoint(
    path: str | None = None, topic: str = INPUT_TOPIC, servers: str = BOOTSTRAP_SERVERS
) -> QueueEndpoint:
    """The job's input: a landed folder when ``path`` is given, else the input topic."""
    return QueueEndpoint(topic=topic, servers=servers, path=path)


def output_endpoint(
    path: str | None = None, topic: str = OUTPUT_TOPIC, servers: str = BOOTSTRAP_SERVERS
) -> QueueEndpoint:
    """The job's output: a folder when ``path`` is given, else the output topic."""
    return QueueEndpoint(topic=topic, servers=servers, path=path, group_id=None)


# Maven coordinates of Spark's queue connector for this Spark line.
CONNECTOR_PACKAGE = "org.apache.spark:spark-sql-kafka-0-10_2.13:4.1.2"


def _load_broker(reader):
    """Load a broker source, explaining a missing connector instead of a bare lookup error."""
    try:
        return reader.load()
    except Exception as err:
        if "Failed to find data source" in str(err) or "DATA_SOURCE_NOT_FOUND" in str(err):
            raise RuntimeError(
                f"reading a queue topic needs Spark's queue connector on the classpath; "
                f"start Spark with spark.jars.packages={CONNECTOR_PACKAGE} or read a folder instead"
            ) from err
        raise


def _folder_and_glob(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """A streaming file source reads a folder; one file becomes folder + glob."""
    if path.endswith(".parquet") and not fs.is_dir(spark, path):
        return os.path.dirname(path) or ".", os.path.basename(path)
    return path, None


def read_queue(spark: SparkSession, source: QueueEndpoint) -> DataFrame:
    """All records of the topic or folder, as a batch, with the fixed schema."""
    if source.is_folder:
        return spark.read.schema(QUEUE_RECORD).parquet(source.path)
    reader = (
        spark.read.format("kafka")
        .option("kafka.bootstrap.servers", source.servers)
        .option("subscribe", source.topic)
        .option("startingOffsets", "earliest")
        .option("endingOffsets", "latest")
    )
    return _load_broker(reader).select(*QUEUE_RECORD.fieldNames())


def read_queue_stream(
    spark: SparkSession,
    source: QueueEndpoint,
    starting: str | StartOffsets = "latest",
    max_records_per_batch: int | None = None,
    max_files_per_batch: int | None = None,
    started_at: float | None = None,
) -> DataFrame:
    """The topic or folder as an unbounded stream of queue records.

    ``starting`` is ``earliest``, ``latest``, or the first offset to read of
    each partition as ``{topic: {partition: offset}}``; partitions not named
    are read from their first record.  A broker topic applies it through its
    offsets.  A folder is filtered by them; with ``latest`` only files
    written after ``started_at`` (epoch seconds, fixed when the query first
    started) are read, through the file modification time that Spark's file
    source exposes as hidden metadata.
    """
    offsets = starting if isinstance(starting, dict) else None
    if offsets is None and starting not in ("earliest", "latest"):
        raise ValueError("starting must be 'earliest', 'latest' or offsets by topic and partition")
    if source.is_folder:
        folder, glob = _folder_and_glob(spark, source.path)
        reader = spark.readStream.schema(QUEUE_RECORD)
        if glob:
            reader = reader.option("pathGlobFilter", glob)
        if max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_batch))
        stream = reader.parquet(folder)
        if starting == "latest":
            if started_at is None:
                raise ValueError("a folder read from 'latest' needs started_at")
            stream = stream.where(
                F.col("_metadata.file_modification_time") > F.timestamp_seconds(F.lit(started_at))
            )
        if offsets:
            rows = [(topic, partition, first) for topic, firsts in offsets.items() for partition, first in firsts.items()]
            first = spark.createDataFrame(rows, "topic string, partition int, _first long")
            stream = stream.join(F.broadcast(first), ["topic", "partition"], "left").where(F.col("offset") >= F.coalesce("_first", F.lit(0)))
        return stream.select(*QUEUE_RECORD.fieldNames())
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", source.servers)
        .option("subscribe", source.topic)
        .option("startingOffsets", starting if offsets is None else json.dumps(offsets))
        .option("failOnDataLoss", "true")
    )
    if source.group_id:
        reader = reader.option("kafka.group.id", source.group_id)
    if max_records_per_batch:
        reader = reader.option("maxOffsetsPerTrigger", str(max_records_per_batch))
    return _load_broker(reader).select(*QUEUE_RECORD.fieldNames())


def as_queue_records(values: DataFrame, topic: str, value_col: str = "value") -> DataFrame:
    """Unkeyed queue records (key null, value, topic) for the given values."""
    return values.select(
        F.lit(None).cast("binary").alias("key"),
        F.col(value_col).cast("binary").alias("value"),
        F.lit(topic).alias("topic"),
    )


def write_queue(records: DataFrame, target: QueueEndpoint, mode: str = "append") -> None:
    """Write (key, value, topic) rows to the folder or the brokers."""
    if target.is_folder:
        records.write.mode(mode).parquet(target.path)
        return
    (
        records.write.format("kafka")
        .option("kafka.bootstrap.servers", target.servers)
        .option("topic", target.topic)
        .save()
    )


def queue_stream_writer(records: DataFrame, target: QueueEndpoint, checkpoint: str, query_name: str | None = None):
    """A stream writer for (key, value, topic) rows; call ``start()`` on it.

    The folder sink commits each micro-batch once; the broker sink delivers
    at least once, so a retried batch may repeat records but never loses one.
    """
    writer = records.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    if target.is_folder:
        return writer.format("parquet").option("path", target.path)
    return (
        writer.format("kafka")
        .option("kafka.bootstrap.servers", target.servers)
        .option("topic", target.topic)
    )
