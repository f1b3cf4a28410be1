"""Physical plans: no nested loops, no Python in batch jobs, one scan, pushed filters."""

from __future__ import annotations

import inspect
import re

import pytest

from conftest import data_dir
from iplens.operators.ranges import nearest_ranges
from iplens.plans import blocks as B
from iplens.plans import standard as S

BATCH_REPORTS = {
    name: fn
    for module in (S, B)
    for name, fn in inspect.getmembers(module, inspect.isfunction)
    if fn.__module__ == module.__name__ and not name.startswith("_") and name != "table"
}
# These write files while being built, so their plans are checked through their parts.
NEEDS_CHECKPOINT = {"sort_by_ip", "write_unknown_ips", "write_location_csv_report"}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(set(BATCH_REPORTS) - NEEDS_CHECKPOINT))
def test_batch_reports_join_by_hash_and_stay_in_the_jvm(spark, name):
    plan = _plan(BATCH_REPORTS[name](spark, str(data_dir() / "sf0.001")))
    for node in ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython",
                 "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan, f"{name} plans {node}"


def test_monthly_coverage_reads_the_log_once_with_two_columns(spark):
    plan = _plan(S.ip_coverage_month(spark, str(data_dir() / "sf0.001")))
    assert plan.count("page_views.parquet") == 1
    assert "ReadSchema: struct<log_dir:string,ip:bigint>" in plan
    assert "PushedFilters: [Or(EqualTo(log_dir,2018_07),StringStartsWith(log_dir,2018_07_))]" in plan
    assert "ExistenceJoin" in plan and "BroadcastHashJoin" in plan


def test_location_table_filters_before_deduplicating(spark):
    df = S.ip_location_table(spark, str(data_dir() / "sf0.001"))
    optimized = df._jdf.queryExecution().optimizedPlan().toString()
    # the validity filter sits below the whole-row deduplication, so rejected rows are never shuffled
    assert optimized.rindex("Filter") > optimized.index("Aggregate [ip#")
    assert _plan(df).count("Exchange hashpartitioning") == 2


def test_capped_rows_need_no_join_back_on_the_ip(spark):
    plan = _plan(S.capped_dsp_rows(spark, str(data_dir() / "sf0.001")))
    assert "SortMergeJoin" not in plan and "BroadcastHashJoin" not in plan
    assert "partial_count" in plan


def test_coverage_counts_partially_before_the_shuffle(spark):
    plan = _plan(S.ip_coverage_month(spark, str(data_dir() / "sf0.001")))
    partial = plan.index("partial_count(1)")
    shuffle = plan.index("Exchange hashpartitioning(ip")
    assert shuffle < partial  # the printed plan lists the consumer above the producer


def test_location_reports_shuffle_three_columns_when_copies_share_a_key(spark):
    plan = _plan(S.ip_location_table(spark, str(data_dir() / "sf0.001")))
    assert "ReadSchema: struct<ip:string,location:string,log_dir:string,request_id:string>" in plan


def test_nearest_ranges_scan_buckets_without_pairing_points_and_ranges(spark):
    points = spark.createDataFrame([(5,), (150,), (70000,)], "ip bigint")
    ranges = spark.createDataFrame([(100, 200), (300, 400)], "ip_from bigint, ip_to bigint")
    plan = _plan(nearest_ranges(points, "ip", ranges))
    # the only joins attach the per-bucket carry tables, one for each running scan
    assert plan.count("BroadcastHashJoin") == 2
    assert "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan
    # the event windows are partitioned by the address bucket; only the carry windows run unpartitioned
    assert len(re.findall(r"windowspecdefinition\(_scan_bucket#\d+L, _pos#", plan)) == 2
    assert len(re.findall(r"windowspecdefinition\(_scan_bucket#\d+L (ASC|DESC)", plan)) == 2
