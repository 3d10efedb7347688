"""Queue endpoints and unkeyed records."""

from __future__ import annotations

import os

from tumblecash.sources.queue import as_queue_records, input_endpoint, output_endpoint, read_queue, write_queue


def test_default_endpoints():
    src, out = input_endpoint(), output_endpoint()
    assert (src.topic, src.servers, src.group_id, src.is_folder) == ("input-topic", "localhost:9092", "custom-group", False)
    assert (out.topic, out.servers, out.group_id, out.is_folder) == ("output-topic", "localhost:9092", None, False)
    assert input_endpoint(path="/landed").is_folder


def test_folder_round_trip(spark, scratch):
    # Made-up message values.
    values = spark.createDataFrame([(b'{"name":"Ana"}',), (b"{}",)], "value binary")
    target = output_endpoint(path=os.path.join(scratch, "out"), topic="summaries")
    write_queue(as_queue_records(values, target.topic), target)
    back = spark.read.parquet(target.path)
    assert sorted(bytes(r.value) for r in back.collect()) == [b'{"name":"Ana"}', b"{}"]
    assert back.where("key is not null or topic != 'summaries'").count() == 0


def test_read_landed_folder_with_fixed_schema(spark, odd):
    records = read_queue(spark, input_endpoint(path=f"{odd}/atm_messages.parquet"))
    assert records.columns == ["key", "value", "topic", "partition", "offset", "timestamp", "timestampType"]
    assert records.count() > 0
