"""Streaming reports over a folder of the standard tables.

Each report streams a table of the folder from the beginning, runs until all
of it is processed, and returns the published result.  The checkpoint and
output folders are new for every call (under ``spark.checkpoint.dir``), so a
report always starts from nothing; to keep a stream running across restarts,
call the ``start_*`` jobs of :mod:`iplens.streaming.jobs` with folders of
your own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from iplens.operators.locations import valid_ad_rows
from iplens.operators.ranges import RangeIndex
from iplens.sources.logs import select_month
from iplens.sources.ranges import ranges_from_lines
from iplens.streaming import jobs
from iplens.streaming.common import run_until_drained, stream_table, work_folder

YEAR, MONTH, CAP = 2018, 7, 2


def stored_range_index(spark: SparkSession, range_lines: DataFrame, folder: str) -> RangeIndex:
    """Validate the range lines once, store the valid ranges, and index the stored copy.

    Every micro-batch joins with this stored table, so the range file is
    parsed once per run, not once per batch.
    """
    ranges_from_lines(range_lines).write.mode("overwrite").parquet(folder)
    return RangeIndex.build(spark.read.parquet(folder))


def _month_views(spark: SparkSession, root: str, work: str, year: int, month: int) -> tuple[DataFrame, RangeIndex]:
    lines = spark.read.parquet(f"{root.rstrip('/')}/ip_range_lines.parquet")
    rows = select_month(stream_table(spark, root, "page_views"), year, month)
    return rows, stored_range_index(spark, lines, f"{work}/ranges")


def streaming_ip_coverage(spark: SparkSession, root: str, year: int = YEAR, month: int = MONTH) -> DataFrame:
    work = work_folder(spark, "coverage")
    rows, index = _month_views(spark, root, work, year, month)
    run_until_drained(jobs.start_coverage(rows, index, f"{work}/out"), f"{work}/checkpoint")
    return jobs.read_coverage(spark, f"{work}/out")


def streaming_unknown_ips(spark: SparkSession, root: str, year: int = YEAR, month: int = MONTH) -> DataFrame:
    work = work_folder(spark, "unknown-ips")
    rows, index = _month_views(spark, root, work, year, month)
    run_until_drained(jobs.start_unknown_ips(spark, rows, index, f"{work}/out"), f"{work}/checkpoint")
    return jobs.read_unknown_ips(spark, f"{work}/out")


def streaming_word_count(spark: SparkSession, root: str) -> DataFrame:
    work = work_folder(spark, "word-count")
    lines = stream_table(spark, root, "text_lines")
    run_until_drained(jobs.start_word_count(spark, lines, f"{work}/out"), f"{work}/checkpoint")
    return jobs.read_word_count(spark, f"{work}/out")


def streaming_daily_views(spark: SparkSession, root: str) -> DataFrame:
    work = work_folder(spark, "daily-views")
    views = stream_table(spark, root, "page_views")
    run_until_drained(jobs.start_daily_views(spark, views, f"{work}/out"), f"{work}/checkpoint")
    return jobs.read_daily_views(spark, f"{work}/out")


def streaming_dsp_distinct(spark: SparkSession, root: str) -> DataFrame:
    work = work_folder(spark, "ad-distinct")
    rows = stream_table(spark, root, "dsp_log")
    run_until_drained(jobs.start_distinct_rows(rows, f"{work}/out"), f"{work}/checkpoint")
    return spark.read.schema(rows.schema).parquet(f"{work}/out")


def streaming_ip_location_table(spark: SparkSession, root: str, year: int = YEAR, month: int = MONTH,
                                cap: int = CAP) -> DataFrame:
    work = work_folder(spark, "locations")
    rows = valid_ad_rows(select_month(stream_table(spark, root, "dsp_log"), year, month))
    run_until_drained(jobs.start_location_table(spark, rows, f"{work}/out", cap), f"{work}/checkpoint")
    return jobs.read_location_table(spark, f"{work}/out")


def streaming_location_changes(spark: SparkSession, root: str, year: int = YEAR, month: int = MONTH,
                               cap: int = CAP) -> DataFrame:
    work = work_folder(spark, "location-changes")
    rows = valid_ad_rows(select_month(stream_table(spark, root, "dsp_log"), year, month))
    run_until_drained(jobs.start_location_changes(spark, rows, f"{work}/out", cap), f"{work}/checkpoint")
    return jobs.read_location_changes(spark, f"{work}/out")
