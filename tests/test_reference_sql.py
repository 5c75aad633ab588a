"""Every batch job against its reference SQL, run by DuckDB over the same tables.

Runs on the smallest folder and on the folder of odd rows (nulls, repeated rows and keys).
"""

import duckdb
import pytest

from tests.conftest import data_dir
from tests.helpers import assert_same_rows
from windtally.plans import batch, review, review_sql
from windtally.plans import reference_sql as sql

TABLES = ("sale_messages", "sale_upload_lines", "stat_requests", "consumer_sessions",
          "upload_pickups")

JOBS = [
    "decode_sales", "quarantine_bad_records", "normalize_keys", "rekey_sales",
    "key_collisions", "assign_windows", "windowed_count", "windowed_stats", "hourly_stats",
    "running_stats", "flag_late", "flag_late_by_partition", "window_stats_late_aware",
    "retained_stats", "store_as_of_arrival", "late_drop_summary", "fetch_windows",
    "latest_per_key", "lookup_statistic", "lookup_many", "lookup_many_retained",
    "lookup_miss_reasons", "dedupe_redeliveries", "offset_audit", "exactly_once_stats",
    "repeated_sale_ids", "restart_overcount", "trace_records", "transform_records",
    "bulk_load_upload_files", "upload_validation_report", "upload_file_stats",
    "upload_first_load_stats", "answer_requests_live",
]


def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job", JOBS)
def test_job_matches_reference_sql(spark, scale, job):
    folder = data_dir(scale)
    actual = getattr(batch, job)(spark, folder).toPandas()
    expected = duck(folder).execute(getattr(sql, job.upper())).df()
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job", [
    "retention_sizing", "overcount_by_session", "correct_stats_history", "build_sales_ledger",
    "hourly_best_sellers", "upload_late_loads"])
def test_review_job_matches_reference_sql(spark, scale, job):
    folder = data_dir(scale)
    actual = getattr(review, job)(spark, folder).toPandas()
    expected = duck(folder).execute(getattr(review_sql, job.upper())).df()
    assert_same_rows(actual, expected)
