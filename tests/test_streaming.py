"""The streaming store on made-up deliveries split into micro-batches in different ways.

Its results must equal the batch operators' whatever the batch boundaries, across a restart,
and in every transformer mode.
"""

import uuid
from datetime import timedelta
from pathlib import Path

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.helpers import T0, assert_same_rows, messages_df, sale_payload
from windtally.operators import decode, keyed, lateness, transform, windows
from windtally.operators.arrival import arrival_range
from windtally.sources.streams import arrival_ranges, landed_topic_stream, \
    replay_topic
from windtally.streaming import store as st
from windtally.streaming import topic

# (seq, make, seconds after T0); includes late sales, out-of-order times and a label change.
SALES = [(1, "A", 10), (2, "B", 299), (3, "A", 300), (4, "A", 20), (5, "A", 30),
         (6, "A", 590), (7, "B", 400), (8, "a", 310), (9, "C", 900), (10, "A", 650),
         (11, "B", 905), (12, "C", 1210), (13, "A", 1100), (14, "a", 1200)]


def deliveries(spark, redeliver=False):
    rows = [(seq, seq % 3, seq, None, sale_payload(make, "2024", str(seq)),
             T0 + timedelta(seconds=sec)) for seq, make, sec in SALES]
    rows.append((100, 1, 999, None, "not json", T0 + timedelta(seconds=1205)))
    rows.append(rows[2])  # a copy the landing wrote twice
    if redeliver:
        # Consumer restarts: positions delivered again under later arrival positions.
        rows.append((101, rows[5][1], rows[5][2], None, rows[5][4], rows[5][5]))
        rows.append((102, rows[12][1], rows[12][2], None, rows[12][4], rows[12][5]))
    return messages_df(spark, rows)


def batch_results(spark, msgs):
    w = windows.assign_windows(keyed.rekey(decode.decode_sales(msgs)))
    f = lateness.flag_late(w, arrival_range(msgs))
    return f, lateness.late_aware_statistics(f), lateness.retained_statistics(f)


def run_store(spark, msgs, root, files, **options):
    source = f"{root}/source"
    replay_topic(msgs, source, files)
    layout = st.StoreLayout(root)
    options.setdefault("decode_mode", decode.LENIENT)
    st.run_until_caught_up(landed_topic_stream(spark, source), st.StatisticsStore(layout, **options))
    return layout


@pytest.mark.parametrize("files", [1, 3, 7])
def test_store_equals_batch_whatever_the_batches(spark, scratch_dir, files):
    msgs = deliveries(spark)
    flags, history, retained = batch_results(spark, msgs)
    layout = run_store(spark, msgs, scratch_dir, files, keep_history=True)
    assert_same_rows(st.read_live(spark, layout).toPandas(), retained.toPandas())
    assert_same_rows(st.read_history(spark, layout).toPandas(), history.toPandas())
    rebuilt = st.rebuild_from_changelog(st.read_changelog(spark, layout))
    assert_same_rows(rebuilt.toPandas(), history.toPandas())
    late = st.read_output(spark, layout, "late_sales", flags.schema).select("arrival_seq")
    assert sorted(r[0] for r in late.collect()) == sorted(
        r[0] for r in flags.where("late").select("arrival_seq").collect())
    quarantined = st.read_output(spark, layout, "quarantine", msgs.schema)
    assert [r["arrival_seq"] for r in quarantined.collect()] == [100]


def test_restart_from_checkpoint_resumes(spark, scratch_dir):
    msgs = deliveries(spark)
    _, _, retained = batch_results(spark, msgs)
    source = f"{scratch_dir}/source"
    layout = st.StoreLayout(scratch_dir)
    replay_topic(msgs.where("arrival_seq <= 7"), source, 2)
    st.run_until_caught_up(landed_topic_stream(spark, source),
                           st.StatisticsStore(layout, decode_mode=decode.LENIENT))
    replay_topic(msgs.where("arrival_seq > 7"), source, 2)
    st.run_until_caught_up(landed_topic_stream(spark, source),
                           st.StatisticsStore(layout, decode_mode=decode.LENIENT))
    assert_same_rows(st.read_live(spark, layout).toPandas(), retained.toPandas())


def test_retried_batch_is_idempotent(spark, scratch_dir):
    msgs = deliveries(spark)
    layout = run_store(spark, msgs, scratch_dir, 3)
    before = st.read_changelog(spark, layout).toPandas()
    # Run the last micro-batch again, as a retry after a failure would.
    last = st.latest_batch(spark, layout)["batch_id"]
    store = st.StatisticsStore(layout, decode_mode=decode.LENIENT)
    tail = msgs.where(F.col("arrival_seq").between(*arrival_ranges(msgs, 3)[-1]))
    store.process_batch(tail, last)
    assert_same_rows(st.read_changelog(spark, layout).toPandas(), before)


@pytest.mark.parametrize("files", [1, 3, 7])
def test_closed_windows_are_published_once(spark, scratch_dir, files):
    """Published and live windows together are the whole history, whatever the batches."""
    msgs = deliveries(spark)
    flags, history, retained = batch_results(spark, msgs)
    layout = run_store(spark, msgs, scratch_dir, files, publish_closed=True)
    published = st.read_output(spark, layout, "closed_windows", st.CLOSED_SCHEMA).toPandas()
    both = published.drop(columns=["closed_seq", "batch_id"])
    assert_same_rows(pd.concat([both, retained.toPandas()]), history.toPandas())
    firsts = flags.groupBy("window_start").agg(F.min("arrival_seq")).collect()
    for row in published.itertuples():
        assert row.closed_seq == min(first for start, first in firsts
                                     if start - row.window_start >= timedelta(seconds=300))
    # Run the last micro-batch again, as a retry after a failure would.
    last = st.latest_batch(spark, layout)["batch_id"]
    part = spark.read.schema(msgs.schema).parquet(f"{scratch_dir}/source")
    written = sorted(Path(layout.table("closed_windows")).rglob("*.parquet"))
    if files == 1:
        st.StatisticsStore(layout, publish_closed=True, decode_mode=decode.LENIENT).process_batch(
            part, last)
        assert sorted(Path(layout.table("closed_windows")).rglob("*.parquet")) == written


def test_exactly_once_drops_redeliveries(spark, scratch_dir):
    msgs = deliveries(spark, redeliver=True)
    first = deliveries(spark, redeliver=False)
    _, _, retained = batch_results(spark, first)
    layout = run_store(spark, msgs, scratch_dir, 4, exactly_once=True)
    assert_same_rows(st.read_live(spark, layout).toPandas(), retained.toPandas())


@pytest.mark.parametrize("mode", st.MODES)
def test_copies_in_different_batches_count_once(spark, scratch_dir, mode):
    """Arrival 2 and the bad arrival 6 come again in the second batch; 3 comes there first."""
    rows = {seq: (seq, 0, seq, None, sale_payload("A", "2024", str(seq)) if seq != 6 else "ping", T0)
            for seq in range(1, 8)}
    store = st.StatisticsStore(st.StoreLayout(scratch_dir), decode_mode=decode.LENIENT, mode=mode)
    for batch, seqs in enumerate([(1, 2, 4, 6, 1), (2, 3, 6, 5, 7, 7), (4, 2)]):
        store.process_batch(messages_df(spark, [rows[q] for q in seqs]), batch)
        if batch:  # as a retry after a failure would
            store.process_batch(messages_df(spark, [rows[q] for q in seqs]), batch)
    live, = st.read_live(spark, store.layout).collect()
    reasons = spark.read.parquet(store.layout.bad_reasons).select("reason", "deliveries").collect()
    assert live["quantity"] == 6 and [tuple(r) for r in reasons] == [("not_json", 1)]


@pytest.mark.parametrize("mode", [st.PREDICTABLE, st.UNPREDICTABLE])
def test_transformer_modes_agree(spark, scratch_dir, mode):
    msgs = deliveries(spark)
    _, _, retained = batch_results(spark, msgs)
    layout = run_store(spark, msgs, scratch_dir, 3, mode=mode)
    assert_same_rows(st.read_live(spark, layout).toPandas(), retained.toPandas())
    trace = spark.read.parquet(layout.table("trace"))
    assert trace.count() == len(SALES)
    label = "PREDICTABLE" if mode == st.PREDICTABLE else "UNPREDICTABLE"
    assert trace.where(F.col("trace").endswith(f"[{label}].")).count() == trace.count()


def test_strict_mode_stops_on_bad_payload(spark, scratch_dir):
    with pytest.raises(Exception, match="bad payload"):
        run_store(spark, deliveries(spark), scratch_dir, 2, decode_mode=decode.STRICT)


def test_kafka_records_map_to_landed_schema(spark):
    from windtally.sources.streams import kafka_records_to_messages
    from windtally.sources.tables import MESSAGE_SCHEMA
    # Made-up Kafka source rows: binary key and value, partition, offset and timestamp.
    rows = [(b"k1", sale_payload("A", "2024").encode(), 3, 7, T0),
            (None, b"ping", 0, 8, T0 + timedelta(milliseconds=1))]
    records = spark.createDataFrame(rows, "key binary, value binary, partition int, "
                                          "offset long, timestamp timestamp")
    out = kafka_records_to_messages(records)
    assert out.schema.fieldNames() == MESSAGE_SCHEMA.fieldNames()
    got = sorted(out.collect(), key=lambda r: r["arrival_seq"])
    assert [r["topic_offset"] for r in got] == [7, 8]
    assert got[0]["msg_key"] == "k1" and got[1]["msg_value"] == "ping"


@pytest.mark.parametrize("files", [1, 2, 6])
def test_topic_history_does_not_depend_on_batches(spark, scratch_dir, files):
    """Each partition has its own clock; counted, late and bad messages add up to all."""
    # Made-up messages (partition, offset, seconds): partition 1 runs an hour behind.
    sold = [(0, 0, 4000), (0, 1, 3900), (0, 2, 4300), (0, 3, 3950), (0, 4, 9000), (0, 5, 4310),
            (1, 0, 10), (1, 1, 20), (1, 2, 400), (1, 3, 30), (1, 4, 410), (1, 5, 4299)]
    rows = [(offset, part, offset, None, sale_payload("A", "2024", f"{part}-{offset}"),
             T0 + timedelta(seconds=sec)) for part, offset, sec in sold]
    rows.append((6, 1, 6, None, "not json", T0))
    replay_topic(messages_df(spark, rows), f"{scratch_dir}/source", files, "topic_offset")
    layout = st.StoreLayout(scratch_dir)
    st.run_until_caught_up(landed_topic_stream(spark, f"{scratch_dir}/source"),
                           topic.TopicStore(layout))
    history = topic.read_topic_history(spark, layout)
    got = {int((r["window_start"] - T0.replace(tzinfo=None)).total_seconds()): r["quantity"]
           for r in history.collect()}
    # 3950 and 4310 in partition 0 and 30 in partition 1 arrive after their windows expired.
    assert got == {3900: 2, 4200: 2, 9000: 1, 0: 2, 300: 2}
    late = spark.read.parquet(layout.table("late_sales")).count()
    bad = spark.read.parquet(layout.table("quarantine")).count()
    assert (sum(got.values()), late, bad) == (9, 3, 1)


@pytest.mark.parametrize("resume", [False, True])
def test_live_topic_store_keeps_open_windows(spark, scratch_dir, resume):
    """The slowest partition decides what stays, even one whose first sale comes last."""
    # Made-up messages (partition, seconds), a list for each micro-batch.
    batches = [[(0, 10), (0, 400)], [(0, 1000), (0, 4000)], [(0, 4010), (1, 650)], [(1, 1010)],
               [(1, 3800), (0, 3950)]]
    expected = [{0: 1, 300: 1}, {0: 1, 300: 1, 900: 1, 3900: 1}, {600: 1, 900: 1, 3900: 2},
                {900: 2, 3900: 2}, {3600: 1, 3900: 3}]
    layout = st.StoreLayout(scratch_dir)
    store = topic.LiveTopicStore(layout, partitions=(0, 1))
    for number, sold in enumerate(batches):
        rows = [(0, part, 10 * number + i, None, sale_payload("A", "2024"), T0 + timedelta(seconds=s))
                for i, (part, s) in enumerate(sold)]
        if resume:
            store = topic.LiveTopicStore(layout, partitions=(0, 1))
        for _ in range(1 + resume):  # the second time as a retry after a failure would
            store.process_batch(messages_df(spark, rows), number)
        stored = spark.read.parquet(f"{layout.live_state}/batch_id={number}")
        assert {int((r["window_start"] - T0.replace(tzinfo=None)).total_seconds()): r["quantity"]
                for r in stored.collect()} == expected[number]
    if not resume:
        assert len(list(Path(layout.live_state).glob("batch_id=*"))) == 2
    assert topic.read_live_topic(spark, layout).count() == 2


class Counting(transform.RecordTransformer):
    """Writes one file per batch of records it is given, named for their number."""

    def __init__(self, folder):
        self.folder = folder

    def transform_batch(self, batch):
        (Path(self.folder) / f"{uuid.uuid4().hex}-{len(batch)}").touch()
        return batch


@pytest.mark.parametrize("mode", [st.PREDICTABLE, st.UNPREDICTABLE])
def test_transformer_sees_each_record_once(spark, scratch_dir, mode):
    msgs = deliveries(spark).dropDuplicates()
    seen = Path(scratch_dir) / "seen"
    seen.mkdir()
    run_store(spark, msgs, scratch_dir, 2, mode=mode, factory=lambda: Counting(str(seen)))
    assert sum(int(p.name.split("-")[1]) for p in seen.iterdir()) == len(SALES)


def test_replay_is_cut_by_deliveries_not_by_positions(spark):
    """Positions far apart don't add micro-batches; more deliveries do."""
    far = spark.range(100).selectExpr("id * 100000000 arrival_seq")
    assert len(arrival_ranges(far, 4, most=1000)) == 4
    ranges = arrival_ranges(far, 4, most=10)
    assert len(ranges) == 10 and ranges[0][0] == 0 and ranges[-1][1] == 9_900_000_000


def written_in_order(monkeypatch, spark, tmp_path, **options):
    """Run one micro-batch; the tables it wrote with their rows, and what stood there before."""
    written, write = [], st._write_batch
    layout = st.StoreLayout(str(tmp_path / "store"))

    def record(df, path, batch_id):
        written.append((Path(path).name, df, Path(layout.positions).exists()))
        write(df, path, batch_id)

    monkeypatch.setattr(st, "_write_batch", record)
    st.StatisticsStore(layout, decode_mode=decode.LENIENT, **options).process_batch(
        deliveries(spark), 0)
    return written


def test_live_windows_are_saved_after_closed_ones(spark, tmp_path, monkeypatch):
    """Saving them drops the cached statistics, which the closed windows would compute again."""
    names = [name for name, _, _ in
             written_in_order(monkeypatch, spark, tmp_path, publish_closed=True)]
    assert names[-3:] == ["closed_windows", "live", "progress"]


def test_positions_are_remembered_after_the_statistics(spark, tmp_path, monkeypatch):
    """Remembering them drops the cached sales, which the statistics would decode again."""
    written = written_in_order(monkeypatch, spark, tmp_path, exactly_once=True)
    assert {name: positions for name, _, positions in written}["progress"] is False
    assert (tmp_path / "store/checkpoint/store/positions").exists()


def test_trace_in_place_needs_no_sort(spark, tmp_path, monkeypatch):
    written = written_in_order(monkeypatch, spark, tmp_path, mode=st.UNPREDICTABLE)
    trace = {name: df for name, df, _ in written}["trace"]
    assert "Sort [arrival_seq" not in trace._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize("clock", [None, T0 + timedelta(seconds=600)])
def test_late_sales_are_split_as_flagged(spark, clock):
    sales = windows.assign_windows(keyed.keyed_sales(
        decode.decode_sales(deliveries(spark)))).persist()
    rng, seed = arrival_range(sales), None if clock is None else F.lit(clock)
    flagged = lateness.flag_late(sales, rng, initial_clock=seed)
    on_time, late = lateness.split_late(sales, lateness.first_arrivals(sales), rng,
                                        initial_clock=seed)
    assert_same_rows(on_time.toPandas(), flagged.where("not late").toPandas()[on_time.columns])
    assert_same_rows(late.toPandas(), flagged.where("late").toPandas()[late.columns])
