"""User record functions over keyed sales.

A record transformer sees one keyed sale at a time and returns one (possibly changed) keyed
sale. It is set up once per task before its first record and torn down once after its last,
like a stream processor's init and close. Placement is the caller's choice:

* `transform_by_key` regroups by key first, so one task runs the function over every sale of
  a key, in arrival order;
* `transform_in_place` runs it in the task that read the sales, before any regrouping, so one
  key may be spread over several tasks.

The function runs in Arrow batches through `mapInPandas`. A transformer that can work on a
whole batch overrides `transform_batch`; the default calls `transform` per record.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from typing import Callable

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from windtally.operators.keyed import KEYED_COLUMNS

# Ship this module's runner and base transformer to Python workers by value, so executors
# run them even where this package is not installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Labels of the two transformer placements, as written in trace lines.
PREDICTABLE = "PREDICTABLE"
UNPREDICTABLE = "UNPREDICTABLE"


class RecordTransformer:
    """Base transformer: returns every record unchanged."""

    def open(self, task: int) -> None:
        """Called once per task before the first record."""

    def transform(self, key: str, sale: dict) -> tuple[str, dict]:
        return key, sale

    def transform_batch(self, batch: pd.DataFrame) -> pd.DataFrame:
        """Apply `transform` to each record of a batch of keyed sales."""
        if type(self).transform is RecordTransformer.transform:
            return batch
        out = []
        for rec in batch.to_dict("records"):
            key, sale = self.transform(rec["key"], rec)
            out.append({**sale, "key": key})
        return pd.DataFrame(out, columns=batch.columns)

    def close(self) -> None:
        """Called once per task after the last record."""


TransformerFactory = Callable[[], RecordTransformer]


def _run(factory: TransformerFactory, with_position: bool):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ctx = TaskContext.get()
        task = ctx.partitionId() if ctx is not None else 0
        transformer = factory()
        transformer.open(task)
        seen = 0
        try:
            for batch in batches:
                out = transformer.transform_batch(batch)
                if with_position:
                    out = out.assign(task=task,
                                     seen=range(seen + 1, seen + 1 + len(out)))
                    seen += len(out)
                yield out
        finally:
            transformer.close()
    return run


def _with_position_schema(schema: T.StructType) -> T.StructType:
    return T.StructType(list(schema.fields) + [
        T.StructField("task", T.IntegerType()), T.StructField("seen", T.LongType())])


def transform_records(keyed: DataFrame, factory: TransformerFactory = RecordTransformer,
                      with_position: bool = False) -> DataFrame:
    """Run the transformer over keyed sales where they are; optionally record the task and
    the 1-based position at which that task's transformer received each record."""
    schema = keyed.schema
    if with_position:
        schema = _with_position_schema(schema)
    return keyed.mapInPandas(_run(factory, with_position), schema)


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compress the sales of each batch into one block per part; the last column is the part."""
    packing = pa.ipc.IpcWriteOptions(compression="zstd")
    for batch in batches:
        rows, parts = batch.select(batch.schema.names[:-1]), batch.column(batch.num_columns - 1)
        for part in parts.unique():
            block = pa.BufferOutputStream()
            with pa.ipc.new_stream(block, rows.schema, options=packing) as out:
                out.write_batch(rows.filter(pc.equal(parts, part)))
            yield pa.RecordBatch.from_arrays(
                [pa.array([part.as_py()], pa.int32()),
                 pa.array([block.getvalue().to_pybytes()], pa.binary())], ["part", "block"])


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in batch.column(0):
            with pa.ipc.open_stream(block.as_buffer()) as rows:
                yield from rows


def in_key_order(keyed: DataFrame, tasks: int, slices: int | None = None) -> DataFrame:
    """Regroup by key into `tasks` parts, each ordered by (key, arrival).

    A hot key makes its part much larger than the others, too large to sort in memory. So sales are
    sorted in `slices` of about equal size, whatever their keys (by default as many as the session
    has shuffle partitions), and packed into compressed blocks. The task of a part then has only its
    blocks to put in order.
    """
    slices = slices or int(keyed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = ("_part", "key", "arrival_seq")
    blocks = (
        keyed.withColumn("_part", F.pmod(F.hash("key"), F.lit(tasks)))
        .repartitionByRange(slices, *order)
        .sortWithinPartitions(*order)
        .mapInArrow(_pack, "part int, block binary")
        .withColumn("place", F.monotonically_increasing_id())  # slices are in order, too
    )
    return (blocks.repartitionById(tasks, F.col("part")).sortWithinPartitions("place")
            .select("block").mapInArrow(_unpack, keyed.schema))


def transform_by_key(keyed: DataFrame, factory: TransformerFactory = RecordTransformer,
                     tasks: int = 10, with_position: bool = True,
                     slices: int | None = None) -> DataFrame:
    """Regroup by key into `tasks` parts, order each part by (key, arrival), then transform."""
    return transform_records(in_key_order(keyed, tasks, slices), factory, with_position)


def transform_in_place(keyed: DataFrame, factory: TransformerFactory = RecordTransformer,
                       with_position: bool = True) -> DataFrame:
    """Transform in the reading task, in arrival order within it, with no regrouping."""
    return transform_records(keyed.sortWithinPartitions("arrival_seq"), factory, with_position)


def _quoted(c: str):
    return F.concat(F.lit("'"), F.coalesce(F.col(c), F.lit("null")), F.lit("'"))


def trace_line(label: str):
    """The transformer's trace line for a keyed sale, with values raw and nulls as null."""
    return F.concat(
        F.lit("Transforming car with key: "), F.coalesce(F.col("key"), F.lit("null")),
        F.lit(", value: Car{id="), _quoted("id"),
        F.lit(", make="), _quoted("make"),
        F.lit(", year="), _quoted("year"),
        F.lit("}. ["), F.lit(label), F.lit("]."),
    )


def trace_records(keyed: DataFrame, label: str = PREDICTABLE) -> DataFrame:
    """Keyed sales unchanged, plus the trace line the pass-through transformer prints."""
    return keyed.select(*KEYED_COLUMNS, trace_line(label).alias("trace"))
