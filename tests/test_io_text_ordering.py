"""Sources, sinks, text statistics, ordering and approximate reports."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from iplens.operators import text
from iplens.operators.ordering import dense_positions, top_k
from iplens.plans import coverage as C
from iplens.plans import standard as S
from iplens.plans.coverage import run_ip_coverage
from iplens.plans.locations import run_binary_day_location_table, run_ip_location_table
from iplens.sinks.files import dated_csv_name, read_location_csv, write_location_csv, write_numbers_as_text
from iplens.sources.logs import EmptyMonthError, decode_binary_strings, scan_month, scan_month_dirs

# Six made-up lines covering empty, blank, leading-space, double-space and tab cases.
LINES = ["a b a", "", " a", "b  c ", "   ", "A\tb"]


def _lines(spark):
    return spark.createDataFrame([("f", i, v) for i, v in enumerate(LINES)], "file_name string, line_no long, value string")


def test_word_count_and_vocabulary(spark):
    counts = {r["word"]: r["n"] for r in text.word_count(_lines(spark)).collect()}
    assert counts == {"a": 3, "": 3, "b": 2, "c": 1, "A\tb": 1}
    v = text.vocabulary(_lines(spark)).first()
    assert (v["tokens"], v["vocabulary"]) == (10, 5)


def test_tokens_keep_positions(spark):
    toks = sorted((r["line_no"], r["pos"], r["token"]) for r in text.tokenize(_lines(spark), keep=("line_no",)).collect())
    assert toks[:4] == [(0, 1, "a"), (0, 2, "b"), (0, 3, "a"), (1, 1, "")]
    assert not [t for t in toks if t[0] == 4]


def test_line_stats_are_case_and_accent_exact(spark):
    lines = spark.createDataFrame([(v,) for v in LINES + ["ă", "ă", "B"]], "value string")
    row = text.line_stats(lines, {"with_a": "a", "with_b": "b"}).first()
    assert (row["lines"], row["with_a"], row["with_b"]) == (9, 3, 3)


def test_lines_containing_does_not_normalise(spark):
    lines = spark.createDataFrame([("của",), ("của",), ("CỦA",)], "value string")
    assert [r["value"] for r in text.lines_containing(lines, "của").collect()] == ["của"]


def test_top_k_ties_and_ranks(spark):
    df = spark.createDataFrame([("b", 2), ("a", 2), ("c", 5), ("", 1)], "word string, n long")
    got = [tuple(r) for r in top_k(df, [F.col("n").desc(), F.col("word").asc()], 3).select("rank", "word", "n").collect()]
    assert got == [(1, "c", 5), (2, "a", 2), (3, "b", 2)]


def test_dense_positions_are_gapless_and_ordered(spark):
    rows = [(f"{i % 37}.0.0.{i % 5}", i) for i in range(500)] + [(None, 999)]
    df = spark.createDataFrame(rows, "ip string, k long").repartition(7)
    got = dense_positions(df, [F.col("ip").asc()]).collect()
    assert sorted(r["pos"] for r in got) == list(range(1, len(rows) + 1))
    by_pos = sorted(got, key=lambda r: r["pos"])
    keys = [r["ip"] for r in by_pos]
    assert keys[0] is None and keys[1:] == sorted(k for k in keys if k is not None)


def test_scan_month_of_daily_directories(spark, scratch):
    names = ["2018_07_01", "2018_07_16", "2018_07", "2018_070_1", "2018_7_02", "2018_08_01", "2017_07_01", "tmp"]
    for i, name in enumerate(names):
        spark.createDataFrame([(i, name)], "id long, tag string").write.parquet(f"{scratch}/{name}")
    got = scan_month_dirs(spark, scratch, 2018, 7)
    assert sorted((r["tag"], r["log_dir"]) for r in got.collect()) == [
        ("2018_07", "2018_07"), ("2018_07_01", "2018_07_01"), ("2018_07_16", "2018_07_16")
    ]
    with pytest.raises(Exception):
        scan_month_dirs(spark, scratch, 2018, 9).count()


def test_scan_month_pushes_the_month_filter(spark):
    path = str(data_dir() / "sf0.001" / "page_views.parquet")
    plan = scan_month(spark, path, 2018, 7)._jdf.queryExecution().executedPlan().toString()
    assert "StringStartsWith(log_dir,2018_07_)" in plan
    with pytest.raises(EmptyMonthError):
        scan_month(spark, path, 2019, 1, require_rows=True)


def test_decode_binary_replaces_invalid_bytes(spark):
    df = spark.createDataFrame([(bytearray(b"1.2.3.4"), bytearray(b"ok\xff"), None)], "ip binary, src binary, location binary")
    row = decode_binary_strings(df).first()
    assert (row["ip"], row["src"], row["location"]) == ("1.2.3.4", "ok�", None)


def test_location_csv_round_trip(spark, scratch):
    # A made-up row with a quote inside and a leading space that must survive.
    df = spark.createDataFrame([("1.1.1.1", 'a "q"', " Ha Noi")], "ip string, city_name string, region_name string")
    path = write_location_csv(df, scratch, dt.date(2018, 8, 5))
    assert path.endswith("ipgoogle_5_AUGUST_2018.csv")
    raw = b"".join(open(f, "rb").read() for f in sorted(glob.glob(f"{path}/part-*")))
    assert raw.startswith(b"ip,city_name,region_name\r\n")
    assert b'"a ""q"""' in raw and b"\r\n" in raw
    assert [tuple(r) for r in read_location_csv(spark, path).collect()] == [("1.1.1.1", 'a "q"', " Ha Noi")]
    write_location_csv(df, scratch, dt.date(2018, 8, 5))  # an existing output is replaced
    assert dated_csv_name(dt.date(2018, 12, 25), "x") == "x_25_DECEMBER_2018.csv"


def test_unknown_ips_text_folder_refuses_to_overwrite(spark, scratch):
    df = spark.createDataFrame([(5,), (4294967295,)], "ip long")
    write_numbers_as_text(df, "ip", f"{scratch}/unknown")
    assert sorted(r["value"] for r in spark.read.text(f"{scratch}/unknown").collect()) == ["4294967295", "5"]
    with pytest.raises(Exception):
        write_numbers_as_text(df, "ip", f"{scratch}/unknown")


def test_coverage_job_from_files_to_files(spark, scratch):
    root = data_dir() / "sf0.001"
    lines = spark.read.parquet(str(root / "ip_range_lines.parquet"))
    lines.write.text(f"{scratch}/ranges")
    totals = run_ip_coverage(spark, f"{scratch}/ranges", str(root / "page_views.parquet"), 2018, 7,
                             unknown_out=f"{scratch}/unknown", quarantine_out=f"{scratch}/bad_lines")
    want = S.ip_coverage_month(spark, str(root)).first().asDict()
    assert totals == want
    assert spark.read.text(f"{scratch}/unknown").count() == want["unknown_ips"]
    assert spark.read.parquet(f"{scratch}/bad_lines").count() == S.range_line_rejects(spark, str(root)).count()


def test_location_jobs_from_files_to_files(spark, scratch):
    root = data_dir() / "odd"
    path = run_ip_location_table(spark, str(root / "dsp_log.parquet"), 2018, 7, dt.date(2018, 8, 5), scratch,
                                 quarantine_out=f"{scratch}/rejected")
    got = sorted(tuple(r) for r in read_location_csv(spark, path).collect())
    assert got == sorted(tuple(r) for r in S.ip_location_table(spark, str(root)).collect())
    assert spark.read.parquet(f"{scratch}/rejected").where("reason = 'valid'").count() == 0
    day = run_binary_day_location_table(spark, str(root / "dsp_day_binary.parquet"), dt.date(2018, 7, 27),
                                        f"{scratch}/day")
    assert os.path.basename(day) == "ipgoogle_27_JULY_2018.csv"
    got = sorted(tuple(r) for r in read_location_csv(spark, day).collect())
    assert got == sorted(tuple(r) for r in S.ip_location_table_binary_day(spark, str(root)).collect())


def _exact_distinct_by_dir(spark, root):
    log = spark.read.parquet(f"{root}/page_views.parquet")
    return {r["log_dir"]: r["n"] for r in log.groupBy("log_dir").agg(F.countDistinct("ip").alias("n")).collect()}


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_approximate_reports_stay_within_bounds(spark, folder):
    root = str(data_dir() / folder)
    exact = _exact_distinct_by_dir(spark, root)
    for r in S.approx_distinct_ips_by_day(spark, root).collect():
        assert abs(r["approx_distinct_ips"] - exact[r["log_dir"]]) <= 0.05 * exact[r["log_dir"]] + 1
    unknown = {r["log_dir"]: r["unknown_ips"] for r in S.ip_coverage_by_day(spark, root).collect()}
    for r in S.approx_unknown_ips_by_day(spark, root).collect():
        assert abs(r["approx_unknown_ips"] - unknown[r["log_dir"]]) <= 0.05 * unknown[r["log_dir"]] + 1
    vocab = S.vocabulary_size(spark, root).first()["vocabulary"]
    assert abs(S.approx_vocabulary_size(spark, root).first()["approx_vocabulary"] - vocab) <= 0.02 * vocab
    counts = C.ip_view_counts(S._month_views(spark, root, 2018, 7).select("ip"))
    n = counts.agg(F.sum("views")).first()[0]
    exact_ips = {r["ip"]: r["views"] for r in counts.where("ip IS NOT NULL").collect()}
    heavy = {r["ip"]: r["approx_views"] for r in S.approx_heavy_ips(spark, root).collect()}
    assert {ip for ip, v in exact_ips.items() if v >= 0.01 * n} <= set(heavy)
    assert all(exact_ips[ip] >= 0.005 * n and abs(v - exact_ips[ip]) <= 0.005 * n for ip, v in heavy.items())
    values = sorted(exact_ips.values())
    for r in S.approx_ip_view_quantiles(spark, root).collect():
        below = sum(1 for v in values if v <= r["views"])
        above = sum(1 for v in values if v >= r["views"])
        assert r["views"] in values
        assert below >= (r["q"] - 0.01) * len(values) and above >= (1 - r["q"] - 0.01) * len(values)


def _daily_folders(spark, table_path: str, folder: str) -> None:
    """Write a log table as one Parquet folder per daily directory, as logs are delivered."""
    log = spark.read.parquet(table_path)
    for name in [r["log_dir"] for r in log.select("log_dir").distinct().collect()]:
        log.where(F.col("log_dir") == name).drop("log_dir").write.parquet(f"{folder}/{name}")


def test_jobs_read_daily_folders(spark, scratch):
    from iplens.plans.locations import run_ad_rejects
    from iplens.sources.ranges import load_ip_ranges

    root = data_dir() / "sf0.001"
    spark.read.parquet(str(root / "ip_range_lines.parquet")).write.text(f"{scratch}/ranges")
    _daily_folders(spark, str(root / "page_views.parquet"), f"{scratch}/views")
    totals = run_ip_coverage(spark, f"{scratch}/ranges", f"{scratch}/views", 2018, 7, daily_dirs=True)
    assert totals == S.ip_coverage_month(spark, str(root)).first().asDict()

    ranges = load_ip_ranges(spark, f"{scratch}/ranges", quarantine_out=f"{scratch}/bad")
    assert ranges.count() == S.load_ip_ranges(spark, str(root)).count()
    assert spark.read.parquet(f"{scratch}/bad").count() == S.range_line_rejects(spark, str(root)).count()

    _daily_folders(spark, str(root / "dsp_log.parquet"), f"{scratch}/ads")
    counts = run_ad_rejects(spark, f"{scratch}/ads", 2018, 7, f"{scratch}/rejected", daily_dirs=True)
    want = {r["reason"]: r["n_rows"] for r in S.dsp_rejects_by_reason(spark, str(root)).collect()}
    assert counts == want
    assert spark.read.parquet(f"{scratch}/rejected").count() == sum(n for r, n in want.items() if r != "valid")
