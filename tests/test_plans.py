"""Plan shapes: running values over the sales never run in one partition, and no Python
operator appears outside the record-transformer jobs."""

import re

import pytest

from tests.conftest import data_dir
from windtally.plans import batch

PYTHON_OPERATORS = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "MapInArrow",
                    "FlatMapGroupsInPandas")


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", ["flag_late", "flag_late_by_partition",
                                 "window_stats_late_aware", "running_stats",
                                 "retained_stats", "lookup_many"])
def test_no_single_partition_stage_over_sales(spark, job):
    plan = physical_plan(getattr(batch, job)(spark, data_dir("sf0.001")))
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "SinglePartition" in line:
            # Only the small per-bucket summary, or one partial aggregate row per task of a
            # global aggregate, may be gathered in one partition.
            below = "\n".join(lines[i + 1:i + 4])
            assert "_arrival_bucket" in below or "HashAggregate(keys=[]" in below, \
                "\n".join(lines[i:i + 6])


@pytest.mark.parametrize("job", ["decode_sales", "windowed_stats", "window_stats_late_aware",
                                 "lookup_many", "exactly_once_stats", "upload_file_stats",
                                 "trace_records"])
def test_no_python_in_plan(spark, job):
    plan = physical_plan(getattr(batch, job)(spark, data_dir("sf0.001")))
    assert not any(op in plan for op in PYTHON_OPERATORS)


def test_scan_reads_only_needed_columns(spark):
    plan = physical_plan(batch.offset_audit(spark, data_dir("sf0.001")))
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", plan)
    assert schemas and all("msg_value" not in s for s in schemas)
