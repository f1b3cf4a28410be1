"""Streaming jobs end where the batch jobs are, however input is batched or restarted."""

from __future__ import annotations

import glob
import os
import shutil
from collections import Counter

import pytest
from pyspark.sql.types import StructType

from compare import duckdb_rows, normalised, spark_rows
from conftest import data_dir
from iplens.operators.locations import valid_ad_rows
from iplens.operators.ranges import RangeIndex
from iplens.plans import locations as loc
from iplens.plans import reference_sql as R
from iplens.plans import standard as S
from iplens.sources.logs import select_month
from iplens.streaming import jobs
from iplens.streaming import standard as ST
from iplens.streaming.common import run_until_drained, stream_files

REPORTS = {
    "streaming_ip_coverage": (ST.streaming_ip_coverage, R.MONTHLY_COVERAGE_SQL),
    "streaming_unknown_ips": (ST.streaming_unknown_ips, R.UNKNOWN_IP_VIEWS_SQL),
    "streaming_word_count": (ST.streaming_word_count, R.WORD_COUNT_SQL),
    "streaming_ip_location_table": (ST.streaming_ip_location_table, R.LOCATION_TABLE_SQL),
    "streaming_daily_views": (ST.streaming_daily_views, R.DAILY_VIEWS_SQL),
    "streaming_dsp_distinct": (ST.streaming_dsp_distinct, R.ALL_DISTINCT_AD_ROWS_SQL),
}


@pytest.mark.parametrize("name", sorted(REPORTS))
def test_streaming_report_matches_batch_answer(spark, name):
    report, sql = REPORTS[name]
    root = str(data_dir() / "odd")
    got = normalised(spark_rows(report(spark, root)))
    want = normalised(duckdb_rows(root, sql))
    assert got == want


def _staged_parts(spark, table_path: str, folder: str, parts: int) -> list[str]:
    """Write a table as several files, to feed a stream a few files at a time."""
    spark.read.parquet(table_path).repartition(parts).write.parquet(folder)
    return sorted(glob.glob(os.path.join(folder, "part-*.parquet")))


def _feed(files: list[str], folder: str) -> None:
    os.makedirs(folder, exist_ok=True)
    for f in files:
        shutil.copy(f, folder)


def test_coverage_stream_survives_restart_and_batching(spark, scratch):
    root = str(data_dir() / "sf0.001")
    files = _staged_parts(spark, f"{root}/page_views.parquet", f"{scratch}/staged", 6)
    incoming, out, ckpt = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ckpt"
    schema = spark.read.parquet(f"{root}/page_views.parquet").schema
    index = ST.stored_range_index(spark, spark.read.parquet(f"{root}/ip_range_lines.parquet"), f"{scratch}/ranges")

    def run():
        rows = select_month(stream_files(spark, incoming, schema, max_files_per_trigger=1), 2018, 7)
        run_until_drained(jobs.start_coverage(rows, index, out), ckpt)

    _feed(files[:3], incoming)
    run()
    _feed(files[3:], incoming)
    run()
    got = normalised(spark_rows(jobs.read_coverage(spark, out)))
    assert got == normalised(spark_rows(S.ip_coverage_month(spark, root)))
    versions = spark.read.parquet(out)
    assert versions.select("version").distinct().count() == 6


def test_coverage_stream_counts_an_unknown_ip_once_over_all_batches(spark, scratch):
    # Addresses at both ends of a bitmap block, repeated in later batches, with null and the highest address.
    batches = [[5, 32767, 32768, None], [5, 32768, 32769, 2**32 - 1], [0, 0, 5, None, 2**32 - 1]]
    index = RangeIndex.build(spark.createDataFrame([(32768, 32768)], "ip_from bigint, ip_to bigint"))
    for number, ips in enumerate(batches, 1):
        spark.createDataFrame([(ip,) for ip in ips], "ip bigint").coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        rows = stream_files(spark, f"{scratch}/in", StructType.fromDDL("ip bigint"))
        run_until_drained(jobs.start_coverage(rows, index, f"{scratch}/out"), f"{scratch}/state")
        run_until_drained(jobs.start_unknown_ips(spark, rows, index, f"{scratch}/unknown"), f"{scratch}/unknown-state")
        seen = [ip for part in batches[:number] for ip in part]
        unknown = Counter(ip for ip in seen if ip not in (None, 32768))
        total, covered, unknown_ips, pct = jobs.read_coverage(spark, f"{scratch}/out").first()
        assert (total, covered, unknown_ips) == (len(seen), seen.count(32768), len(unknown))
        assert pct == pytest.approx(100 * covered / total)
        assert dict(map(tuple, jobs.read_unknown_ips(spark, f"{scratch}/unknown").collect())) == unknown


def test_coverage_before_any_row(spark, scratch):
    assert tuple(jobs.read_coverage(spark, f"{scratch}/out").first()) == (0, 0, 0, None)


def _location_restart(spark, scratch, start, cap=2):
    root = str(data_dir() / "sf0.001")
    files = _staged_parts(spark, f"{root}/dsp_log.parquet", f"{scratch}/staged", 5)
    incoming, out, ckpt = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ckpt"
    schema = spark.read.parquet(f"{root}/dsp_log.parquet").schema

    def run():
        rows = valid_ad_rows(select_month(stream_files(spark, incoming, schema, max_files_per_trigger=2), 2018, 7))
        run_until_drained(start(spark, rows, out, cap), ckpt)

    _feed(files[:2], incoming)
    run()
    _feed(files[2:], incoming)
    run()
    return out, normalised(spark_rows(S.ip_location_table(spark, root, cap=cap)))


def test_location_stream_survives_restart_and_ends_at_batch_table(spark, scratch):
    out, want = _location_restart(spark, scratch, jobs.start_location_table)
    assert normalised(spark_rows(jobs.read_location_table(spark, out))) == want
    assert normalised(spark_rows(jobs.location_table_from_state(spark, out))) == want


@pytest.mark.parametrize("cap", [1, 2, 3])
def test_location_change_feed_survives_restart_and_ends_at_batch_table(spark, scratch, cap):
    out, want = _location_restart(spark, scratch, jobs.start_location_changes, cap)
    assert normalised(spark_rows(jobs.read_location_table(spark, out))) == want
    assert normalised(spark_rows(jobs.table_from_changes(spark, out))) == want
    changes = jobs.read_location_changes(spark, out)
    assert changes.where("old_city IS NULL AND new_city IS NULL").count() == 0
    assert set(r["change"] for r in changes.select("change").distinct().collect()) <= {"added", "removed", "changed"}


def test_location_changes_replay_to_the_table(spark):
    root = str(data_dir() / "odd")
    changes = ST.streaming_location_changes(spark, root)
    latest = changes.groupBy("ip", "region_name").agg({"batch_id": "max"}).withColumnRenamed("max(batch_id)", "b")
    last = changes.join(latest, ["ip", "region_name"]).where("batch_id = b AND change <> 'removed'")
    got = normalised(spark_rows(last.select("ip", "new_city", "region_name")))
    assert got == normalised(spark_rows(S.ip_location_table(spark, root)))


def test_word_count_stream_restart(spark, scratch):
    root = str(data_dir() / "odd")
    files = _staged_parts(spark, f"{root}/text_lines.parquet", f"{scratch}/staged", 4)
    incoming, out, ckpt = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ckpt"
    schema = spark.read.parquet(f"{root}/text_lines.parquet").schema

    def run():
        lines = stream_files(spark, incoming, schema, max_files_per_trigger=1)
        run_until_drained(jobs.start_word_count(spark, lines, out), ckpt)

    _feed(files[:1], incoming)
    run()
    _feed(files[1:], incoming)
    run()
    assert normalised(spark_rows(jobs.read_word_count(spark, out))) == normalised(
        spark_rows(S.word_count(spark, root))
    )


def test_dedup_stream_writes_each_row_once_across_restarts(spark, scratch):
    root = str(data_dir() / "odd")
    files = _staged_parts(spark, f"{root}/dsp_log.parquet", f"{scratch}/staged", 4)
    incoming, out, ckpt = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ckpt"
    schema = spark.read.parquet(f"{root}/dsp_log.parquet").schema

    def run():
        rows = stream_files(spark, incoming, schema, max_files_per_trigger=1)
        run_until_drained(jobs.start_distinct_rows(rows, out), ckpt)

    _feed(files[:2], incoming)
    run()
    _feed(files[2:], incoming)
    run()
    got = spark.read.schema(schema).parquet(out)
    assert normalised(spark_rows(got)) == normalised(spark_rows(loc.distinct_rows(spark.read.parquet(f"{root}/dsp_log.parquet"))))


def test_folder_table_restart_and_rows_that_differ_in_which_column_is_null(spark, scratch):
    from iplens.streaming.common import run_until_drained, stream_table

    root = f"{scratch}/tables"
    rows = [("r1", None, "x"), ("r1", "x", None), ("r2", "a", "b"), ("r2", "a", "b")]
    spark.createDataFrame(rows, "request_id string, a string, b string").repartition(3).write.parquet(f"{root}/log.parquet")
    spark.createDataFrame([("other", "", "")], "request_id string, a string, b string").write.parquet(f"{root}/log_old.parquet")
    run_until_drained(jobs.start_distinct_rows(stream_table(spark, root, "log"), f"{scratch}/out"), f"{scratch}/state")
    assert sorted(map(str, spark.read.parquet(f"{scratch}/out").collect())) == sorted(
        map(str, spark.createDataFrame(rows[:3], "request_id string, a string, b string").collect())
    )


def test_location_table_survives_a_restart_without_new_files(spark, scratch):
    from iplens.streaming.common import run_until_drained, stream_table

    ads = [("1.2.3.4", "Hue,Hue,VN", "r1"), ("1.2.3.5", "Vinh,Nghe An,VN", "r2")]
    spark.createDataFrame(ads, "ip string, location string, request_id string").write.parquet(f"{scratch}/ads.parquet")
    for _ in range(2):
        run_until_drained(
            jobs.start_location_table(spark, stream_table(spark, scratch, "ads"), f"{scratch}/out"), f"{scratch}/state"
        )
        assert jobs.read_location_table(spark, f"{scratch}/out").count() == 2
