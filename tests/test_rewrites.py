"""Extended ranges, located views, the rebuilt log, location history and campaign report."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from conftest import data_dir
from iplens.plans import history as H
from iplens.plans import rewrites as W
from iplens.plans import standard as S

LINES = ["ip_from,ip_to", "16843009,16843010,Hue,Thua Thien,VN", "16843009,16843010,Hue,Thua Thien,VN", "9,5,a", "1,20,,", "5,6,\"A, B\",C"]
TABLE = [("1.1.1.1", "X", "Y"), ("2.2.2.2", 'a "b", c', "R"), ("3.3.3.3", "P", "R"), ("3.3.3.03", "Q", "R"), ("1.2.3", "P", "R")]


@pytest.fixture()
def inputs(spark):
    return spark.createDataFrame([(x,) for x in LINES], "value string"), spark.createDataFrame(
        TABLE, "ip string, city_name string, region_name string"
    )


def test_ranges_gain_only_addresses_they_lack(spark, inputs, scratch):
    got = W.publish_ranges(*inputs, f"{scratch}/out").drop("line").collect()
    new = [tuple(r)[:4] for r in got if r["is_new"]]
    assert (33686018, 33686018, 'a "b", c', "R") in new
    assert not any(r[0] == 16843009 for r in new)
    assert {(r["ip_from"], r["city_name"], r["region_name"]) for r in got if not r["is_new"]} == {
        (16843009, "Hue", "Thua Thien"), (9, "a", None), (1, "", ""), (5, "A, B", "C")
    }
    written = spark.read.text(f"{scratch}/out/ranges")
    assert set(LINES[1:]) < {r["value"] for r in written.collect()}
    assert [r["value"] for r in spark.read.parquet(f"{scratch}/out/rejected").collect()] == [LINES[0]]
    again = W.extended_ranges(written, inputs[1]).drop("line", "is_new")
    assert Counter(map(tuple, again.collect())) == Counter(tuple(r)[:4] for r in got)


def test_views_take_the_innermost_range(spark, inputs):
    ips = [5] * 50 + [None] * 50 + [1, 7, 16843010, 33686018, 99, -3]
    views = spark.createDataFrame(list(enumerate(ips)), "view_id long, ip long")
    got = W.located_views(views, W.extended_ranges(*inputs)).collect()
    assert sorted(r["view_id"] for r in got) == list(range(len(ips)))
    assert {tuple(r)[1:] for r in got} == {
        (5, "A, B", "C", "range_file"), (None, None, None, None), (1, "", "", "range_file"), (7, "", "", "range_file"),
        (16843010, "Hue", "Thua Thien", "range_file"), (33686018, 'a "b", c', "R", "ad_log"), (99, None, None, None), (-3, None, None, None),
    }


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_located_views_agree_with_the_coverage(spark, folder):
    root = str(data_dir() / folder)
    located = W.located_page_views(spark, root)
    totals = S.ip_coverage_month(spark, root).first()
    sources = Counter(r["location_source"] for r in located.select("location_source").collect())
    assert (sum(sources.values()), sources["range_file"]) == (totals["total_rows"], totals["covered_rows"])


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_rebuilt_log_has_each_view_once_on_its_day(spark, folder):
    views = S.table(spark, str(data_dir() / folder), "page_views")
    rebuilt = W.rebuilt_daily_log(spark, str(data_dir() / folder))
    rows = rebuilt.collect()
    assert rebuilt.schema == views.schema
    assert sorted(r["view_id"] for r in rows) == sorted(r["view_id"] for r in views.select("view_id").distinct().collect())
    old = {r["view_id"]: r["log_dir"] for r in views.collect()}
    days = {r["view_id"]: r["day"] for r in rebuilt.selectExpr("view_id", "date_format(view_time, 'yyyy_MM_dd') AS day").collect()}
    assert all(r["log_dir"] == (days[r["view_id"]] or old[r["view_id"]]) for r in rows)
    assert Counter(map(tuple, W.views_by_own_day(rebuilt).collect())) == Counter(map(tuple, rows))


def test_history_applies_the_cap_within_each_month(spark):
    rows = [
        ("1.1.1.1", "A,R,VN", "2018_07_01", "1"), ("1.1.1.1", "B,R,VN", "2018_08_01", "2"), ("1.1.1.1", "A,R,VN", "2018_09", "3"),
        ("1.1.1.1", "A,R,VN", "2018_09", "3"), ("2.2.2.2", "A,R,VN", "2018_07_3", "4"), ("2.2.2.2", "A,R,VN", "2018_7_02", "5"),
        ("3.3.3.3", "A,R,VN", "2018_07_01", "6"), ("3.3.3.3", "A,R,VN", "2018_07_02", "7"), ("4.4.4.4", "A,R,VN", "2018_13_02", "8"),
    ]
    log = spark.createDataFrame(rows, "ip string, location string, log_dir string, request_id string")
    for key in (None, "request_id"):
        assert {tuple(map(str, r)) for r in H.location_history(log, copy_key=key).collect()} == {
            ("1.1.1.1", "R", "['2018_07', '2018_08', '2018_09']", "True"), ("2.2.2.2", "R", "['2018_07']", "False"),
        }


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_history_of_a_month_is_its_location_table(spark, folder):
    root = str(data_dir() / folder)
    held = H.ip_location_history(spark, root).where("array_contains(months, '2018_07')").select("ip", "region_name")
    assert Counter(map(tuple, held.collect())) == Counter(map(tuple, S.ip_location_table(spark, root).select("ip", "region_name").collect()))


def test_campaign_regions(spark):
    time = dt.datetime(2018, 7, 1)
    rows = [
        (1, "a", "Hue,R,VN", 1.0, time), (1, "a", "Hue,R,VN", 1.0, time), (1, "a", "VN", 3.0, time), (1, "", None, None, time),
        (None, "b", "Hue,,VN", None, time),
    ]
    log = spark.createDataFrame(rows, "campaign_id long, ip string, location string, bid_price double, event_time timestamp")
    assert {tuple(r) for r in H.campaign_regions(log).collect()} == {
        (1, "R", False, 1, 1, 1.0), (1, None, False, 2, 1, 3.0), (1, None, True, 3, 1, 2.0),
        (None, None, False, 1, 1, None), (None, None, True, 1, 1, None),
    }
