"""Record encoders, durable copies, record transformers and uploaded lines, on made-up rows."""

import json
import os
import re
import tempfile
import uuid

from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.helpers import assert_same_rows
from windtally.operators import encode, transform
from windtally.operators.arrival import ArrivalRange
from windtally.plans import batch

# Made-up labels with quotes, backslashes, control and non-ASCII characters.
ODD_TEXT = ['plain', 'with "quote"', 'back\\slash', 'tab\tnew\nline', 'ŠKODA Æ', '', None,
            '\u0001ctl', ' nbsp']


def test_statistics_json_round_trip(spark):
    rows = [(f"k{i}", i, t, t, i + 1) for i, t in enumerate(ODD_TEXT)]
    stats = spark.createDataFrame(rows, "key string, window_start long, make string, "
                                        "year string, quantity long")
    enc = encode.encode_statistics(stats)
    back = encode.decode_statistics(enc).collect()
    got = {r["key"]: (r["make"], r["year"], r["quantity"]) for r in back}
    assert got == {k: (m, y, q) for k, _, m, y, q in rows}
    for r in enc.collect():
        body = json.loads(r["record_value"])
        assert set(body) == {"make", "year", "quantity"}


def test_sales_json_keeps_nulls(spark):
    df = spark.createDataFrame([(1, "k", None, "m", "y")],
                               "arrival_seq long, key string, id string, make string, year string")
    value = encode.encode_sales(df).first()["record_value"]
    assert json.loads(value) == {"id": None, "make": "m", "year": "y"}


def test_durable_copy_by_key(spark):
    location = tempfile.mkdtemp(prefix="windtally-copy-") + "/copy"
    df = batch.repartition_by_key(spark, data_dir("sf0.001"), 10, location)
    rows = df.collect()
    assert len(rows) == batch.rekey_sales(spark, data_dir("sf0.001")).count()
    parts = {}
    for r in rows:
        parts.setdefault(r["key"], set()).add(r["part"])
    assert all(len(p) == 1 for p in parts.values())
    assert {p for ps in parts.values() for p in ps} <= set(range(10))
    # Within a part file, one key's sales keep arrival order.
    files = spark.read.parquet(location).withColumn("f", F.input_file_name())
    for f in [r[0] for r in files.select("f").distinct().collect()][:3]:
        seqs = [(r["key"], r["arrival_seq"]) for r in files.where(F.col("f") == f).collect()]
        by_key = {}
        for k, s in seqs:
            by_key.setdefault(k, []).append(s)
        assert all(v == sorted(v) for v in by_key.values())


def test_published_table_is_replaced(spark):
    """A plain read of the name gives the statistics once, after two runs; lookups may use it."""
    name, folder = f"stats_{uuid.uuid4().hex}", data_dir("sf0.001")
    for _ in range(2):
        batch.materialize_stats(spark, folder, name)
    stats = batch.windowed_stats(spark, folder).toPandas()
    assert_same_rows(spark.table(name).toPandas(), stats)
    assert_same_rows(batch.lookup_stored_stats(spark, folder, name).toPandas(),
                     batch.lookup_stored_stats(spark, folder).toPandas())
    spark.sql(f"DROP TABLE {name}")


def test_each_part_of_a_keyed_copy_has_its_own_task(spark, scratch_dir):
    rows = spark.range(2000).selectExpr("cast(id % 97 as string) key", "id arrival_seq")
    encode.write_through(rows, scratch_dir, 10)
    written = spark.read.parquet(scratch_dir).select(F.input_file_name().alias("f"), "part")
    files = {r.f: r.part for r in written.distinct().collect()}
    # File names start with the number of the task that wrote them.
    assert sorted(int(f.rsplit("/part-", 1)[1][:5]) for f in files) == list(range(10))


def test_large_parts_of_a_keyed_copy_have_several_tasks(spark, scratch_dir):
    """One hot key: its part is cut by arrival, and its files in order hold its sales in order."""
    rows = spark.range(2000).selectExpr("if(id % 3 = 0, 'hot', cast(id % 97 as string)) key",
                                        "id * 100 arrival_seq")
    encode.write_through(rows.repartition(5), scratch_dir, 10, rng=ArrivalRange(0, 199_900), slices=4)
    written = spark.read.parquet(scratch_dir).withColumn("f", F.input_file_name()).toPandas()
    assert len(written) == 2000 and (written.groupby("key")["part"].nunique() == 1).all()
    hot = written[written["key"] == "hot"]
    assert hot["f"].nunique() == 4 and hot.groupby("f").size().max() <= 170
    in_order = hot.sort_values("f", kind="stable")["arrival_seq"]
    assert in_order.is_monotonic_increasing


class CountingTransformer(transform.RecordTransformer):
    """Writes a marker file at setup and at teardown of each task."""

    marker_dir = None

    def open(self, task):
        self.task = task
        open(os.path.join(self.marker_dir, f"open-{task}-{os.getpid()}"), "w").close()

    def transform(self, key, sale):
        return key, sale

    def close(self):
        open(os.path.join(self.marker_dir, f"close-{self.task}-{os.getpid()}"), "w").close()


def test_transform_by_key_places_keys_and_orders(spark):
    marker_dir = tempfile.mkdtemp(prefix="windtally-markers-")

    class Marking(CountingTransformer):
        pass
    Marking.marker_dir = marker_dir
    out = batch.transform_by_key(spark, data_dir("sf0.001"), 10, Marking).toPandas()
    src = batch.rekey_sales(spark, data_dir("sf0.001")).toPandas()
    assert len(out) == len(src) and out["arrival_seq"].is_unique
    assert (out.groupby("key")["task"].nunique() == 1).all()
    for _, g in out.groupby("key"):
        g = g.sort_values("arrival_seq")
        assert g["seen"].is_monotonic_increasing
    markers = os.listdir(marker_dir)
    opens = [m for m in markers if m.startswith("open-")]
    assert len(opens) == len([m for m in markers if m.startswith("close-")])
    assert len(opens) == out["task"].nunique()


def test_transform_by_key_sorts_a_hot_key_in_slices(spark):
    """Half of the sales have one key; some have none, and some arrival positions come twice."""
    sales = spark.range(30_000).selectExpr(
        "id - id % 5 % 2 arrival_seq", "if(id % 2 = 0, 'hot', nullif(concat('k', id % 97), 'k7')) key",
        "if(id % 11 = 0, null, cast(id as string)) id", "timestamp_seconds(id) ts").repartition(6)
    out = transform.transform_by_key(sales, tasks=3, slices=7)
    lines = out._jdf.queryExecution().executedPlan().toString().splitlines()
    below = [lines[i + 1] for i, line in enumerate(lines) if re.search(r"Sort \[.*arrival_seq", line)]
    assert below and all("rangepartitioning" in line for line in below)

    assert_same_rows(out.drop("task", "seen").toPandas(), sales.toPandas())
    placed = out.withColumn("part", F.expr("pmod(hash(key), 3)")).orderBy("task", "seen").collect()
    assert all(r["task"] == r["part"] for r in placed)
    for task in range(3):
        rows = [r for r in placed if r["task"] == task]
        assert [r["seen"] for r in rows] == list(range(1, len(rows) + 1))
        order = [(r["key"] or "", r["arrival_seq"]) for r in rows]
        assert order == sorted(order)


def test_transform_in_place_and_trace(spark):
    out = batch.transform_in_place(spark, data_dir("sf0.001")).toPandas()
    assert out["arrival_seq"].is_unique
    assert len(out) == batch.decode_sales(spark, data_dir("sf0.001")).count()
    traced = transform.trace_records(spark.createDataFrame(
        [(1, "2024_aurelia", "1", "Aurelia", "2024", None)],
        "arrival_seq long, key string, id string, make string, year string, ts timestamp"))
    assert traced.first()["trace"] == ("Transforming car with key: 2024_aurelia, value: "
                                       "Car{id='1', make='Aurelia', year='2024'}. [PREDICTABLE].")


def test_pipeline_modes_agree(spark):
    from windtally.operators.pipeline import sales_pipeline
    sales = batch.sales(spark, data_dir("sf0.001"))
    results = [sales_pipeline(sales, mode).toPandas() for mode in ("none", "PREDICTABLE",
                                                                   "unpredictable")]
    from tests.helpers import assert_same_rows
    assert_same_rows(results[1], results[0])
    assert_same_rows(results[2], results[0])


def test_bulk_load_strict_stops_and_lenient_writes(spark):
    import pytest
    with pytest.raises(Exception):
        batch.bulk_load_upload_files(spark, data_dir("sf0.001"), mode="strict")
    loaded = batch.bulk_load_upload_files(spark, data_dir("sf0.001"))
    report = batch.upload_validation_report(spark, data_dir("sf0.001"))
    assert loaded.count() == report.agg(F.sum("valid")).first()[0]
