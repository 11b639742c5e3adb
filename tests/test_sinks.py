"""Topic and channel sinks deliver every row: a topic folder reads back as the
records written, and a channel publisher made per partition sees each message."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from tickwright.operators import records, vendor
from tickwright.sources import sinks
from tickwright.sources.landed import read_records, read_table, stream_table
from tickwright.sources.sinks import channel_publish, topic_publish
from tickwright.streaming import relays
from tickwright.streaming.common import run_to_completion


def test_topic_publish_round_trip(spark, data_root, tmp_path):
    responses = read_table(spark, os.path.join(data_root, "sf0.001"), "intraday_responses")
    bars = vendor.intraday_bar_publish(responses, keep=vendor.RESPONSE_ORDER).withColumnRenamed("fetched_at", "timestamp")
    folder = str(tmp_path / "trading")
    half = responses.agg(F.percentile_approx("response_id", 0.5)).first()[0]
    parts = [bars.where(F.col("response_id") <= half), bars.where(F.col("response_id") > half)]
    for number in (0, 0, 1, 1):  # each batch is handed over twice
        topic_publish(parts[number], folder, f"batch {number}", ["timestamp", "response_id", "position"], 5, first_offset=7)
    back = read_records(spark, folder)
    assert sorted(back.select("key", "value").collect()) == sorted(bars.select("key", "value").collect())
    offsets, partitions = {}, {}
    for r in back.collect():
        offsets.setdefault(r["partition"], []).append(r["offset"])
        partitions.setdefault(r["key"], set()).add(r["partition"])
    assert all(sorted(own) == list(range(7, 7 + len(own))) for own in offsets.values()) and len(offsets) > 1
    assert all(len(own) == 1 for own in partitions.values())


def test_a_publisher_that_is_stopped_repeats_the_same_records(spark, data_root, tmp_path, monkeypatch):
    """Stopped once before its first batch counts, then run again from its checkpoint."""
    sf = os.path.join(data_root, "sf0.001")
    folder, checkpoint = str(tmp_path / "trading"), str(tmp_path / "checkpoint")
    finish = sinks.write_note

    def stop(*args):
        raise RuntimeError("stopped")

    monkeypatch.setattr(sinks, "write_note", stop)
    with pytest.raises(Exception, match="stopped"):
        run_to_completion(relays.intraday_bar_publish(stream_table(spark, sf, "intraday_responses"), folder, checkpoint))
    monkeypatch.setattr(sinks, "write_note", finish)
    run_to_completion(relays.intraday_bar_publish(stream_table(spark, sf, "intraday_responses"), folder, checkpoint))
    expected = vendor.intraday_bar_publish(read_table(spark, sf, "intraday_responses"))
    found = read_records(spark, folder)
    assert found.count() == 2 * expected.count()
    once = found.distinct()
    assert once.count() == expected.count() == once.select("partition", "offset").distinct().count()
    assert sorted(once.select("key", "value").collect()) == sorted(expected.select("key", "value").collect())


def test_channel_publish_uses_one_publisher_per_partition(spark, data_root, tmp_path):
    sf = os.path.join(data_root, "sf0.001")
    out = str(tmp_path / "published")
    os.makedirs(out)

    def factory():
        import uuid

        class FilePublisher:
            # Stands in for an external channel: appends each message to a file.
            def __init__(self):
                self.handle = open(os.path.join(out, uuid.uuid4().hex), "w")

            def publish(self, channel, message):
                self.handle.write(f"{channel}\t{message}\n")

            def close(self):
                self.handle.close()

        return FilePublisher()

    relayed = records.channel_relay(records.distinct_records(read_table(spark, sf, "tick_records")))
    channel_publish(relayed.repartition(4), factory)
    lines = []
    for path in glob.glob(os.path.join(out, "*")):
        with open(path) as f:
            lines += f.read().splitlines()
    assert len(glob.glob(os.path.join(out, "*"))) == 4
    assert sorted(lines) == sorted(f"{r['channel']}\t{r['message']}" for r in relayed.collect())
