"""Sessions, households, shareable views, bursts, reach, filled locations and disjoint ranges on made-up rows."""

from __future__ import annotations

import datetime as dt
import hmac
import random

import pytest

from iplens.operators.text import word_pairs
from iplens.plans import ad_traffic as A
from iplens.plans import rewrites as W
from iplens.plans import visitors as V

START = dt.datetime(2018, 7, 1, 23, 40)
VIEWS = "view_id long, log_dir string, view_time timestamp, ip long, guid long, url string, referrer string, user_agent string, duration_ms int"


def minutes(n: float) -> dt.datetime:
    return START + dt.timedelta(minutes=n)


def views(spark, rows):
    """Rows of (view_id, minute, ip, guid, url)."""
    full = [(v, "2018_07_01", None if m is None else minutes(m), ip, guid, url, url, "made-up browser", 5) for v, m, ip, guid, url in rows]
    return spark.createDataFrame(full, VIEWS)


def test_sessions_run_across_hours_and_split_after_the_gap(spark):
    rows = [(1, 0, 7, 1, "a"), (2, 30, 8, 1, None), (3, 60, 7, 1, "c"), (4, 90.001, None, 1, "d"), (5, None, 7, 1, "e"), (6, 0, 7, None, "f")]
    got = V.sessions(views(spark, [*rows, rows[0]])).orderBy("session_start").collect()
    assert [tuple(r)[1:] for r in got] == [(minutes(0), minutes(60), 3, 2, "a", "c"), (minutes(90.001), minutes(90.001), 1, 0, "d", "d")]


def test_households_follow_chains_but_not_gateways(spark):
    chain = [(n, 0, n // 2, 100 - n // 2 - n % 2, "u") for n in range(40)]
    gateway = [(100 + n, 0, 999, guid, "u") for n, guid in enumerate((81, 200, 201))]
    alone = [(200, 0, None, 300, "u"), (201, 0, 5000, 300, "u"), (202, 0, 5000, None, "u")]
    got = {r["guid"]: (r["household_id"], r["n_guids"]) for r in V.households(views(spark, chain + gateway + alone)).collect()}
    assert got == {guid: (80, 21) for guid in range(80, 101)} | {200: (200, 1), 201: (201, 1), 300: (300, 1)}


def test_shared_views_hide_visitors(spark):
    big = 2**62 + 1
    rows = [(1, 0, 16909060, big, "http://a/b?q#f"), (2, 0, None, big - 1, "#x"), (3, 0, 255, None, None), (3, 0, 255, None, None)]
    share = lambda key: V.shareable_views(views(spark, rows), key).orderBy("view_id").collect()
    got = share(b"one")
    assert [(r["ip_block"], r["page"], r["referring_page"]) for r in got] == [(16909056, "http://a/b", "http://a/b"), (None, "", ""), (0, None, None), (0, None, None)]
    assert [r["visitor"] for r in got] == [hmac.digest(b"one", str(g).encode(), "sha256").hex() for g in (big, big - 1)] + [None, None]
    assert share(b"one") == got and share(b"two")[0]["visitor"] != got[0]["visitor"]


def test_the_secret_stays_out_of_plans(spark):
    shared = V.shareable_views(views(spark, []), b"made-up-secret")
    plan = shared._jdf.queryExecution().toString()
    assert "made-up-secret" not in plan and b"made-up-secret".hex() not in plan.lower()


def ads(spark, rows):
    """Rows of (ip, minute, location, campaign_id), each its own request."""
    full = [(f"{n:03}", ip, minutes(m), location, campaign, "2018_07_01") for n, (ip, m, location, campaign) in enumerate(rows)]
    return spark.createDataFrame([*full, full[0]], "request_id string, ip string, event_time timestamp, location string, campaign_id long, log_dir string")


def test_bursts_match_every_window(spark):
    pick = random.Random(7)
    rows = [(ip, pick.choice([0, 20, 59.9999, 60, 61, 119, 120, 180]) + pick.choice([0, 0, 300]), None, 1) for ip in "aab" * 40] + [("", 0, None, 1), (None, 0, None, 1)]
    got = {r["ip"]: tuple(r)[1:] for r in A.request_bursts(ads(spark, rows)).collect()}
    for ip in "ab":
        times = [m for i, m, *_ in rows if i == ip]
        peak, start = max((sum(t <= other < t + 60 for other in times), -t) for t in times)
        assert got.pop(ip) == (len(times), peak, minutes(-start))
    assert not got


def test_reach_counts_an_ip_once(spark):
    day = 24 * 60
    rows = [("a", 0, None, 1), ("b", 0, None, 1), ("a", day, None, 1), ("c", day, None, 1), ("", day, None, 1), (None, 3 * day, None, 1), ("a", day, None, None)]
    got = sorted((r["campaign_id"] or 0, r["day"].day, *tuple(r)[2:]) for r in A.daily_reach(ads(spark, rows)).collect())
    assert got == [(0, 2, 1, 1, 1), (1, 1, 2, 2, 2), (1, 2, 3, 1, 3), (1, 4, 1, 0, 3)]


def test_locations_come_from_the_nearest_request_in_time(spark):
    day, ip = 24 * 60, "1.2.3.4"
    rows = [
        (ip, 0, None, 1), (ip, 2 * day, "Hue,Region,VN", 1), (ip, 2 * day, "Late,Other,VN", 1), (ip, 2 * day, "VN", 1), (ip, 5 * day, "", 1),
        (ip, 6 * day, "City,,VN", 1), (ip, 9 * day, "Vinh,VN", 1), ("10.0.0.1", 0, "A,B,VN", 1), ("10.0.0.1", 1, None, 1), (None, 0, "A,B,VN", 1), ("9.9.9.9", 0, None, 1),
    ]
    log = ads(spark, rows)
    filled = A.filled_locations(log)
    assert filled.columns == [*log.columns, "city_name", "region_name", "location_source"]
    hue, own, none = ("Hue", "Region", "same_ip"), ("A", "B", "own"), (None, None, None)
    assert [tuple(r)[-3:] for r in filled.orderBy("request_id").collect()] == [
        hue, ("Hue", "Region", "own"), ("Late", "Other", "own"), hue, hue, hue, ("Vinh", "Vinh", "own"), own, none, own, none,
    ]


@pytest.mark.parametrize("wide", [1, 70_000])
def test_disjoint_ranges_keep_every_lookup(spark, scratch, wide):
    pick = random.Random(wide)
    names = ["", ",X", ",X,Y", ',"A, ""b""",Y', ",,"]
    rows = [(pick.randrange(60), pick.randrange(12), pick.choice(names)) for _ in range(25)]
    lines = [f"{start * wide},{(start + size) * wide},{name[1:]}" if name else f"{start * wide},{(start + size) * wide}" for start, size, name in rows]
    lines += [f"{-2**63},{-2**63 + 1},low", f"{2**63 - 1},{2**63 - 1},top", "9,5,reversed", "no range"]
    got = W.publish_disjoint_ranges(spark.createDataFrame([(line,) for line in [*lines, lines[0]]], "value string"), f"{scratch}/out").collect()
    new = sorted(tuple(r) for r in got)
    named = {"": (None, None), ",X": ("X", None), ",X,Y": ("X", "Y"), ',"A, ""b""",Y': ('A, "b"', "Y"), ",,": ("", "")}
    last = lambda name: (name is None, name or "")
    for at in {edge for start, size, _ in rows for x in (start * wide, (start + size) * wide) for edge in (x - 1, x, x + 1)}:
        over = [(-s * wide, (s + n) * wide, last(named[c][1]), last(named[c][0]), named[c]) for s, n, c in rows if s * wide <= at <= (s + n) * wide]
        assert [r[2:] for r in new if r[0] <= at <= r[1]] == ([min(over)[4]] if over else [])
    assert new[0] == (-(2**63), -(2**63) + 1, "low", None) and new[-1] == (2**63 - 1, 2**63 - 1, "top", None)
    assert all(a[1] < b[0] and (a[1] + 1 < b[0] or a[2:] != b[2:]) for a, b in zip(new, new[1:]))
    again = W.publish_disjoint_ranges(spark.read.text(f"{scratch}/out/ranges"), f"{scratch}/again")
    assert sorted(map(tuple, again.collect()), key=repr) == sorted(new, key=repr)
    assert [r["value"] for r in spark.read.parquet(f"{scratch}/out/rejected").collect()] == ["no range"]


def test_word_pairs_and_their_lift(spark):
    got = word_pairs(spark.createDataFrame([("a  b a b",), ("c",), ("",), (None,)], "value string")).collect()
    assert sorted(map(tuple, got)) == [("a", "b", 2, 1.5), ("b", "a", 1, 3.0)]
