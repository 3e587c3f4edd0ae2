"""Plan shape of the batch jobs: no row-at-a-time Python, no cartesian
products, filters and column pruning reaching the Parquet scan."""

import re

import pytest

from shoplens.plans import jobs

# The greedy burst walk falls back to a grouped pandas loop for very long
# runs only; every other job is plain Spark.
GROUPED_PANDAS = {"login_fail_bursts", "ip_fail_bursts"}


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(jobs.BATCH_JOBS))
def test_no_python_rows_or_cartesian(spark, sf001, name):
    plan = physical(jobs.BATCH_JOBS[name](spark, sf001))
    assert "BatchEvalPython" not in plan
    assert "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    if name not in GROUPED_PANDAS:
        assert "FlatMapGroupsInPandas" not in plan


def test_filters_and_columns_reach_the_scan(spark, sf001):
    plan = physical(jobs.hot_items(spark, sf001))
    assert "PushedFilters: [IsNotNull(behavior), EqualTo(behavior,pv)]" in plan
    assert "ReadSchema: struct<item_id:bigint,behavior:string,timestamp:bigint>" in plan


def test_hot_items_shuffles_at_most_four_times(spark, sf001):
    plan = jobs.hot_items(spark, sf001)._jdf.queryExecution().executedPlan()
    text = plan.toString()
    assert text.count("Exchange hashpartitioning") <= 4


def test_few_shuffles_of_the_bitmap_and_few_scans_of_the_funnel(spark, sf001):
    bitmap = physical(jobs.unique_visitors_bloom(spark, sf001))
    assert bitmap.count("Exchange hashpartitioning") == 2  # by chunk, then one row per chunk
    assert physical(jobs.channel_install_funnel(spark, sf001)).count("FileScan parquet") <= 3


@pytest.mark.parametrize("name", ["hot_items_report", "hot_items_five_second_slide"])
def test_no_ranking_holds_all_items_of_an_hour_in_memory(spark, sf001, name):
    plan = jobs.BATCH_JOBS[name](spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert "row_number()" in plan and "unboundedfollowing" not in plan


def test_weak_items_go_before_their_windows_are_listed(spark, sf001):
    plan = jobs.hot_items_five_second_slide(spark, sf001)._jdf.queryExecution().optimizedPlan()
    lines = plan.toString().splitlines()
    dropped = next(i for i, line in enumerate(lines) if re.search(r"cnt#\d+L >= bound#\d+L", line))
    listed = next(i for i, line in enumerate(lines) if "Generate explode(sequence(greatest(" in line)
    assert listed < dropped  # plans show the last step first
