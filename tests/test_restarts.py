"""Stream jobs called on part of a topic, then on all of it, then with nothing new, under one root.

The rest of the topic comes in a file a month older than the first one, as a backfill does."""

import os
import shutil
import tempfile
import time

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tidepool.plans import streams
from tests.compare import normalize_rows, spark_rows

JOBS = ["stream_redelimit", "stream_vehicle_positions", "ingest_action_events", "action_counts_stream", "stream_liveness",
        "unfriend_stream", "vehicle_latest_positions", "session_windows_stream"]


@pytest.fixture(scope="module")
def halves(sf_dir):
    """The earlier and the later half of every topic's messages, in the order in which they were sent."""
    table = pq.read_table(os.path.join(sf_dir, "topic_records.parquet")).sort_by([("timestamp", "ascending")])
    topics = [table.filter(pc.equal(table["topic"], t)) for t in table["topic"].unique()]
    return (pa.concat_tables([t.slice(0, t.num_rows // 2) for t in topics]),
            pa.concat_tables([t.slice(t.num_rows // 2) for t in topics]))


@pytest.mark.parametrize("name", JOBS)
def test_continues_where_it_stopped(spark, sf_dir, halves, name):
    base = tempfile.mkdtemp(prefix="restart-")
    topic = os.path.join(base, "topic_records.parquet")
    os.mkdir(topic)
    shutil.copy(os.path.join(sf_dir, "friend_edges.parquet"), base)
    root, job = os.path.join(base, "job"), getattr(streams, name)
    pq.write_table(halves[0], os.path.join(topic, "a.parquet"))
    first = spark_rows(job(spark, base, root=root))
    pq.write_table(halves[1], os.path.join(topic, "b.parquet"))
    month_ago = time.time() - 30 * 86400
    os.utime(os.path.join(topic, "b.parquet"), (month_ago, month_ago))
    whole = normalize_rows(spark_rows(job(spark, base, root=root)))
    assert whole == normalize_rows(spark_rows(job(spark, sf_dir)))
    assert whole != normalize_rows(first)
    assert whole == normalize_rows(spark_rows(job(spark, base, root=root)))


def test_batch_counts_add_up(spark, sf_dir):
    root = tempfile.mkdtemp(prefix="counts-") + "/job"
    topic = spark.read.parquet(os.path.join(sf_dir, "topic_records.parquet"))
    want = {r["topic"]: r["count"] for r in topic.groupBy("topic").count().collect()}
    for _ in range(2):
        got = {}
        for r in streams.stream_batch_counts(spark, sf_dir, root=root).collect():
            got[r["topic"]] = got.get(r["topic"], 0) + r["messages"]
        assert got == want
