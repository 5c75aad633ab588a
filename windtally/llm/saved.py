"""Intermediate tables of one run, written where every executor can read them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from windtally.settings import shared_work_dir

CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def saved(table: DataFrame) -> DataFrame:
    """The table, written as Parquet to a new folder and read back.

    Unlike a checkpoint it is compressed, and the shuffle files behind it go as soon as it is
    written. For that, a setting of the session is changed while the table is written.
    """
    spark = table.sparkSession
    path, before = shared_work_dir(spark, "table"), spark.conf.get(CLEANUP)
    spark.conf.set(CLEANUP, "true")
    try:
        table.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(CLEANUP, before)
    return spark.read.schema(table.schema).parquet(path)
