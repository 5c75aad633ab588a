"""Array expressions that stay linear in the length of the array."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK = 256


def running_totals(values: Column) -> Column:
    """The sum up to and including each element of an array of numbers, as bigints.

    Appending to an array copies it, so one fold over a long array would take quadratic time.
    The array is therefore summed in blocks, and each block starts from the sum before it.
    """
    blocks = F.transform(
        F.sequence(F.lit(0), F.floor((F.size(values) - 1) / BLOCK).cast("int")),
        lambda b: F.slice(values, b * BLOCK + 1, F.lit(BLOCK)))

    def running(array: Column, first: Column) -> Column:
        empty = F.array().cast("array<bigint>")
        return F.aggregate(
            array, F.struct(first.cast("bigint").alias("sum"), empty.alias("out")),
            lambda acc, x: F.struct(
                (acc["sum"] + x).cast("bigint").alias("sum"),
                F.concat(acc["out"], F.array((acc["sum"] + x).cast("bigint"))).alias("out")),
            lambda acc: acc["out"])

    totals = F.transform(blocks, lambda b: F.aggregate(
        b, F.lit(0).cast("bigint"), lambda acc, x: (acc + x).cast("bigint")))
    before = F.zip_with(running(totals, F.lit(0)), totals, lambda upto, own: upto - own)
    return F.when(F.size(values) == 0, F.array().cast("array<bigint>")).otherwise(
        F.flatten(F.zip_with(blocks, before, running)))
