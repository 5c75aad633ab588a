"""Result tables that jobs publish for others to read."""

from __future__ import annotations

from pyspark.sql import DataFrame

from windtally.settings import shared_work_dir


def publish(rows: DataFrame, table: str | None, order: tuple[str, ...] = ()) -> DataFrame:
    """Write `rows` as the whole contents of a table and return the table.

    `table` is its name in the session's catalog. A table that exists is replaced, so a rerun leaves
    the same contents and any reader of the name finds them. `rows` must not be read from it.
    Without a name the rows go to a new folder of their own. With `order` they are clustered and
    sorted by those columns, so that a reader looking for one value skips most files and row groups.
    """
    spark = rows.sparkSession
    if order:
        rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    if table is None:
        folder = shared_work_dir(spark, "table")
        rows.write.parquet(folder)
        return spark.read.schema(rows.schema).parquet(folder)
    rows.write.mode("overwrite").saveAsTable(table)
    return spark.table(table)
