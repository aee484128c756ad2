"""Device liveness against a literal state machine; stream jobs across a stop and restart."""

import datetime as dt
import json
import os
import tempfile

import pyarrow.parquet as pq
import pytest

from tidepool.operators import devices as DV
from tidepool.plans import streams
from tidepool.sources.sinks import batch_folders
from tidepool.sources.topics import TOPIC_SCHEMA, TopicSink, TopicSource, stream_topic
from tidepool.streaming import actions as A
from tidepool.streaming import relay as R
from tidepool.streaming.runner import run_until_drained
from tests.compare import duck_views, normalize_rows
from tidepool.plans import reference_sql


def _machine(events, timeout_us):
    """Apply the liveness rules one event at a time, in report-time order, register first on ties."""
    state = {}
    for device, kind, t in sorted(set(events), key=lambda e: (e[0], e[2], 0 if e[1] == "register" else 1)):
        reg, last = state.get(device, (False, None))
        if kind == "register":
            reg, last = True, t
        elif reg:
            if t - last < timeout_us:
                last = t
            else:
                reg = False
        state[device] = (reg, last)
    return state


def _check_liveness(spark, base):
    msgs = spark.read.parquet(os.path.join(base, "topic_records.parquet")).where("topic = 'device_heartbeat'")
    ev = DV.parse_heartbeats(msgs)
    rows = [(r.device, r.kind, int(r.report_ts.replace(tzinfo=dt.timezone.utc).timestamp() * 1_000_000))
            for r in ev.collect()]
    as_of = max(t for _, _, t in rows)
    state = _machine(rows, 5_000_000)
    got = {r.device: (r.last_seen, r.alive) for r in DV.heartbeat_liveness(ev).collect()}
    assert got.keys() == state.keys()
    for d, (reg, last) in state.items():
        seen = None if last is None else dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=last)
        assert got[d] == (seen, bool(reg and as_of - last < 5_000_000)), d


def test_liveness_matches_state_machine(spark, sf_dir, odd_dir):
    _check_liveness(spark, sf_dir)
    _check_liveness(spark, odd_dir)


def _split_topic(src, parts):
    """Copy a stored topic table into ``parts`` files, in offset order, for a multi-batch stream."""
    table = pq.read_table(src).sort_by([("offset", "ascending")])
    root = tempfile.mkdtemp(prefix="topic-")
    n = table.num_rows
    files = []
    for i in range(parts):
        piece = table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        path = os.path.join(root, f"part-{i:03d}.parquet")
        files.append((path, piece))
    return root, files


def _run_in_two_goes(spark, sf_dir, make_writer, topic):
    root, files = _split_topic(os.path.join(sf_dir, "topic_records.parquet"), 4)
    ck = tempfile.mkdtemp(prefix="ck-")
    source = TopicSource(path=root)
    for path, piece in files[:2]:
        pq.write_table(piece, path)
    run_until_drained(make_writer(stream_topic(spark, source, topic, max_files_per_trigger=1)), ck)
    for path, piece in files[2:]:
        pq.write_table(piece, path)
    run_until_drained(make_writer(stream_topic(spark, source, topic, max_files_per_trigger=1)), ck)


def test_redelimit_resumes_without_loss_or_repeats(spark, sf_dir):
    out = tempfile.mkdtemp(prefix="relay-") + "/topic"
    _run_in_two_goes(spark, sf_dir, lambda m: R.relay_writer(m, TopicSink("relay_out", path=out)), "relay_in")
    got = normalize_rows([tuple(r) for r in spark.read.parquet(out).select("partition", "offset", "value").collect()])
    want = normalize_rows(duck_views(sf_dir).sql(reference_sql("stream_redelimit")).fetchall())
    assert got == want


def test_liveness_stream_in_many_batches_equals_batch_rules(spark, sf_dir, odd_dir):
    from tidepool.streaming import liveness as LV

    for base in (sf_dir, odd_dir):
        root, files = _split_topic(os.path.join(base, "topic_records.parquet"), 4)
        checkpoint = tempfile.mkdtemp(prefix="live-") + "/c"
        for part in (files[:2], files[2:]):
            for path, piece in part:
                pq.write_table(piece, path)
            messages = stream_topic(spark, TopicSource(path=root), "device_heartbeat", max_files_per_trigger=1)
            run_until_drained(LV.follow_devices(messages).writeStream.outputMode("update").format("noop"), checkpoint)
        got = normalize_rows([tuple(r) for r in LV.current_liveness(spark, checkpoint).collect()])
        want = normalize_rows(duck_views(base).sql(reference_sql("heartbeat_liveness")).fetchall())
        assert got == want


def test_unfriend_stream_resumes(spark, sf_dir):
    from tidepool.streaming import friends as FR

    start = os.path.join(sf_dir, "friend_edges.parquet")
    schema = spark.read.parquet(start).schema
    versions = tempfile.mkdtemp(prefix="edges-") + "/v"

    def writer(m):
        return m.writeStream.foreachBatch(FR.unfriend_batch_writer(start, versions, schema))

    _run_in_two_goes(spark, sf_dir, writer, "friend_delete")
    got = normalize_rows([tuple(r) for r in FR.current_edges(spark, start, versions, schema).collect()])
    want = normalize_rows(duck_views(sf_dir).sql(reference_sql("unfriend")).fetchall())
    assert got == want


@pytest.mark.parametrize("compact_every", [1, 2, 100])
def test_unfriend_stream_merges_requests_and_compacts(spark, compact_every):
    from tidepool.streaming import friends as FR

    root = tempfile.mkdtemp(prefix="edges-")
    start = os.path.join(root, "start")
    edges = spark.createDataFrame([(1, 2, 5), (2, 1, 5), (3, 4, 1), (5, 6, 1), (5, 6, 1), (None, 4, 2)],
                                  "uid long, friend_id long, weight int")
    edges.write.parquet(start)
    versions = os.path.join(root, "v")
    write = FR.unfriend_batch_writer(start, versions, edges.schema, compact_every)

    def send(batch_id, request):  # made-up deletion messages for the test
        write(spark.createDataFrame([("friend_delete", 0, 0, None, None, request)], TOPIC_SCHEMA), batch_id)
        return sorted((r.uid or 0, r.friend_id) for r in FR.current_edges(spark, start, versions, edges.schema).collect())

    assert len(FR.current_edges(spark, start, versions, edges.schema).collect()) == 6
    assert send(0, '{"uid": 1, "friend_id": 2}') == [(0, 4), (3, 4), (5, 6), (5, 6)]
    assert send(1, '{"uid": 4, "friend_id": 3}') == [(0, 4), (5, 6), (5, 6)]
    assert send(1, '{"uid": 4, "friend_id": 3}') == [(0, 4), (5, 6), (5, 6)]
    assert send(2, "no request") == [(0, 4), (5, 6), (5, 6)]
    assert send(3, '{"uid": 5, "friend_id": 6}') == [(0, 4)]


def test_action_counts_over_many_batches(spark, sf_dir):
    root = tempfile.mkdtemp(prefix="actions-")

    def ingest(m):
        rows = A.news(m, with_users=True)
        return rows.writeStream.foreachBatch(A.ingest_batch_writer(f"{root}/t", f"{root}/rejects", f"{root}/counts"))

    _run_in_two_goes(spark, sf_dir, ingest, "user_actions")
    versions = batch_folders(spark, f"{root}/counts")
    assert len(versions) >= 4
    con = duck_views(sf_dir)
    want = normalize_rows(con.sql(reference_sql("action_counts_stream")).fetchall())
    assert normalize_rows(map(tuple, spark.read.schema(A.COUNTS).parquet(versions[max(versions)]).collect())) == want
    assert spark.read.parquet(f"{root}/t").count() == sum(r[2] for r in want)


def test_sessions_close_and_leave_the_state(spark):
    """Made-up actions: a pause of exactly the gap, a repeated message, a late one that joins two sessions."""
    root = tempfile.mkdtemp(prefix="sessions-")
    day = dt.datetime(2024, 3, 1)

    def send(name, *minutes):
        rows = [("user_actions", 0, k, day + dt.timedelta(minutes=at), None, json.dumps(
            {"user_id": 1, "act_time": f"{day + dt.timedelta(minutes=m):%Y-%m-%dT%H:%M:%S}.000Z", "action": "click", "job_code": 2}))
            for k, (m, at) in enumerate(minutes)]
        spark.createDataFrame(rows, TOPIC_SCHEMA).coalesce(1).write.parquet(f"{root}/in/{name}")

    def run():
        source = TopicSource(path=f"{root}/in/*")
        found = streams.session_windows_stream(spark, root, source=source, root=f"{root}/job").collect()
        return sorted((int((r[1] - day).total_seconds() // 60), int((r[2] - day).total_seconds() // 60), r[3]) for r in found)

    send("a", (0, 0), (29, 29), (59, 59), (59, 60), (110, 111), (300, 299))
    assert run() == [(0, 29, 2), (59, 59, 1), (110, 110, 1)]
    send("b", (85, 200), (9000, 9000), (0, 9001))
    assert run() == [(0, 29, 2), (59, 110, 3), (9000, 9000, 1)]
    assert run() == [(0, 29, 2), (59, 110, 3), (9000, 9000, 1)]
    assert spark.read.parquet(f"{root}/job/closed").count() == 2
    assert spark.read.parquet(f"{root}/job/late").count() == 2
    assert spark.read.format("statestore").load(f"{root}/job/checkpoint").count() == 1


def test_counts_are_summed_in_separate_tasks(spark, capsys):
    from tidepool.streaming.actions import COUNTS, total_counts

    day = dt.date(2024, 3, 6)
    total = total_counts(spark.createDataFrame([(day, "click", 2, 1), (day, "click", 3, 0), (day, "cv_send", 1, 1)], COUNTS))
    total.explain()
    assert "Coalesce" not in capsys.readouterr().out
    assert total.rdd.getNumPartitions() == 1
    assert sorted(map(tuple, total.collect())) == [(day, "click", 5, 1), (day, "cv_send", 1, 1)]
