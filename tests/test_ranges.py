"""Range parsing, coverage, interval merging and nearest ranges, against brute force."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from iplens.operators.ranges import (
    RangeIndex,
    best_covering_range,
    merge_ranges,
    nearest_ranges,
    overlapping_pairs,
)
from iplens.plans.coverage import coverage_summary, unknown_ips, unknown_ip_views
from iplens.sources.ranges import parse_range_lines, split_range_lines

# A small range file: an extra field, an overlap, a one-address range, a reversed range.
RANGE_LINES = ["100,200,CityA", "150,250", "300,300", "500,400"]
VIEW_IPS = [99, 100, 100, 175, 175, 175, 250, 251, 251, 300, 450, None]


def _ranges(spark, lines):
    return split_range_lines(spark.createDataFrame([(v,) for v in lines], "value string"))[0]


def _ips(spark, ips):
    return spark.createDataFrame([(i,) for i in ips], "ip bigint")


def test_coverage_counts_a_row_once_and_ignores_reversed_ranges(spark):
    row = coverage_summary(_ips(spark, VIEW_IPS), _ranges(spark, RANGE_LINES)).first()
    assert (row["total_rows"], row["covered_rows"], row["unknown_ips"]) == (12, 7, 3)
    assert row["coverage_pct"] == pytest.approx(100.0 * 7 / 12)
    unknown = sorted(r["ip"] for r in unknown_ips(_ips(spark, VIEW_IPS), _ranges(spark, RANGE_LINES)).collect())
    assert unknown == [99, 251, 450]


def test_repeating_ranges_changes_nothing(spark):
    once = coverage_summary(_ips(spark, VIEW_IPS), _ranges(spark, RANGE_LINES)).first()
    twice = coverage_summary(_ips(spark, VIEW_IPS), _ranges(spark, RANGE_LINES * 2)).first()
    assert once == twice


def test_no_ranges_and_no_rows(spark):
    empty_ranges = _ranges(spark, ["header,line"])
    row = coverage_summary(_ips(spark, [1, 2, 2]), empty_ranges).first()
    assert (row["total_rows"], row["covered_rows"], row["unknown_ips"]) == (3, 0, 2)
    none = coverage_summary(_ips(spark, []), _ranges(spark, RANGE_LINES)).first()
    assert (none["total_rows"], none["covered_rows"], none["unknown_ips"], none["coverage_pct"]) == (0, 0, 0, None)


@pytest.mark.parametrize(
    "line, valid, lo, hi",
    [
        ("1,2", True, 1, 2),
        ("1,2,,,", True, 1, 2),
        ("+1,-2,x", True, 1, -2),
        ("007,8", True, 7, 8),
        ("9223372036854775807,1", True, 9223372036854775807, 1),
        ("9223372036854775808,1", False, None, None),
        ("", False, None, None),
        ("ip_from,ip_to,city_name", False, None, None),
        ('"1","2"', False, None, None),
        ("1", False, None, None),
        ("1,", False, None, None),
        (" 1,2", False, None, None),
        ("1;2", False, None, None),
        (",1,2", False, None, None),
        ("1.5,2", False, None, None),
    ],
)
def test_range_line_validation(spark, line, valid, lo, hi):
    r = parse_range_lines(spark.createDataFrame([(line,)], "value string")).first()
    assert (r["is_valid"], r["ip_from"], r["ip_to"]) == (valid, lo, hi)


def test_region_is_the_fourth_csv_field(spark):
    lines = ['1,2,"Ward 9, Hue",Thua Thien,VN', "1,2,Hue", '3,4,"a ""q""",R,VN', "5,6,c,,VN"]
    got = [r["region_name"] for r in parse_range_lines(spark.createDataFrame([(v,) for v in lines], "value string")).collect()]
    assert got == ["Thua Thien", None, "R", ""]


def _random_ranges(rng: random.Random, n: int, span: int):
    out = []
    for _ in range(n):
        a = rng.randrange(-5, span)
        width = rng.choice([0, 1, 3, 50, 300, 70000, 200000])
        b = a + width if rng.random() > 0.1 else a - 1 - rng.randrange(5)
        out.append((a, b))
    return out


@pytest.mark.parametrize("seed", range(6))
def test_bucketed_joins_match_brute_force(spark, seed):
    rng = random.Random(seed)
    span = 1 << 20
    ranges = _random_ranges(rng, 40, span) + [(0, 0), (span, span)]
    points = [rng.randrange(-10, span + 10) for _ in range(300)] + [a for a, _ in ranges[:5]] + [None]
    rdf = spark.createDataFrame(ranges, "ip_from bigint, ip_to bigint")
    for shift in (8, 16, None):
        index = RangeIndex.build(rdf, shift=shift, max_broadcast_rows=10 if shift == 8 else 2_000_000)
        flagged = index.flag(_ips(spark, points).distinct(), "ip").collect()
        for row in flagged:
            want = row["ip"] is not None and any(a <= row["ip"] <= b for a, b in ranges)
            assert row["covered"] is want, (shift, row)
        inner = index.join(_ips(spark, points), "ip", "inner").count()
        assert inner == sum(1 for p in points if p is not None for a, b in ranges if a <= p <= b)


def _merge_brute(ranges):
    usable = sorted((a, b) for a, b in ranges if a <= b)
    out = []
    for a, b in usable:
        if out and a <= out[-1][1] + 1:
            out[-1][1] = max(out[-1][1], b)
            out[-1][2] += 1
        else:
            out.append([a, b, 1])
    return sorted(tuple(x) for x in out)


@pytest.mark.parametrize("seed", range(6))
def test_merge_matches_brute_force(spark, seed):
    rng = random.Random(100 + seed)
    ranges = _random_ranges(rng, 60, 1 << 22)
    ranges += [(10, 20), (21, 30), (30, 30), (10, 20), (5000000, 5000000)]
    rdf = spark.createDataFrame(ranges, "ip_from bigint, ip_to bigint")
    got = sorted(tuple(r) for r in merge_ranges(rdf).collect())
    assert got == _merge_brute(ranges)


def test_merge_handles_the_ends_of_the_64_bit_range(spark):
    lo, hi = -(1 << 63), (1 << 63) - 1
    ranges = [(lo, lo + 5), (lo + 6, lo + 9), (hi - 3, hi), (0, 0)]
    rdf = spark.createDataFrame(ranges, "ip_from bigint, ip_to bigint")
    assert sorted(tuple(r) for r in merge_ranges(rdf).collect()) == _merge_brute(ranges)


@pytest.mark.parametrize("seed", range(4))
def test_nearest_ranges_match_brute_force(spark, seed):
    rng = random.Random(200 + seed)
    ranges = _random_ranges(rng, 50, 1 << 21)
    points = sorted({rng.randrange(-1000, (1 << 21) + 300000) for _ in range(200)})
    rdf = spark.createDataFrame(ranges, "ip_from bigint, ip_to bigint")
    got = {r["ip"]: (r["below_to"], r["above_from"]) for r in nearest_ranges(_ips(spark, points), "ip", rdf).collect()}
    usable = [(a, b) for a, b in ranges if a <= b]
    for p in points:
        below = max((b for _, b in usable if b < p), default=None)
        above = min((a for a, _ in usable if a > p), default=None)
        assert got[p] == (below, above), p


@pytest.mark.parametrize("shift", [4, 16])
def test_nearest_ranges_with_points_on_bounds(spark, shift):
    # Repeated and reversed ranges, points exactly on starts and ends, and
    # points far from every range, so carries cross many buckets.
    ranges = [(100, 200), (100, 200), (150, 400), (500, 499), (1000, 1000), (70000, 70010)]
    usable = [(a, b) for a, b in ranges if a <= b]
    points = sorted({x for a, b in ranges for x in (a - 1, a, a + 1, b - 1, b, b + 1)} | {0, 5000, 1 << 20})
    rdf = spark.createDataFrame(ranges, "ip_from bigint, ip_to bigint")
    rows = nearest_ranges(_ips(spark, points), "ip", rdf, shift=shift).collect()
    assert len(rows) == len(points)
    got = {r["ip"]: (r["below_to"], r["above_from"]) for r in rows}
    for p in points:
        below = max((b for _, b in usable if b < p), default=None)
        above = min((a for a, _ in usable if a > p), default=None)
        assert got[p] == (below, above), p


def test_overlapping_pairs_match_brute_force(spark):
    rng = random.Random(7)
    ranges = _random_ranges(rng, 80, 1 << 20) + [(1, 5), (1, 5), (5, 9), (10, 12), (13, 14)]
    rdf = spark.createDataFrame(ranges, "ip_from bigint, ip_to bigint")
    got = sorted(tuple(r) for r in overlapping_pairs(rdf).collect())
    distinct = sorted({(a, b) for a, b in ranges if a <= b})
    want = sorted(
        (a[0], a[1], b[0], b[1], min(a[1], b[1]) - max(a[0], b[0]) + 1)
        for i, a in enumerate(distinct)
        for b in distinct[i + 1:]
        if max(a[0], b[0]) <= min(a[1], b[1])
    )
    assert got == want


def test_best_covering_range_prefers_latest_start_then_shortest(spark):
    ranges = spark.createDataFrame(
        [(0, 100, "wide"), (50, 80, "b"), (50, 70, "a"), (50, 70, None), (60, 60, "late"), (90, 95, "c")],
        "ip_from bigint, ip_to bigint, region_name string",
    )
    index = RangeIndex.build(ranges)
    pts = spark.createDataFrame([(10,), (55,), (60,), (75,), (200,), (None,)], "ip bigint")
    got = {r["ip"]: (r["region_name"], r["hit"]) for r in best_covering_range(pts, "ip", index, "region_name", found="hit").collect()}
    assert got == {10: ("wide", True), 55: ("a", True), 60: ("late", True), 75: ("b", True), 200: (None, False),
                   None: (None, False)}


def test_unknown_ip_views_sum_to_uncovered_rows(spark):
    views = unknown_ip_views(_ips(spark, VIEW_IPS), _ranges(spark, RANGE_LINES))
    assert views.agg(F.sum("views")).first()[0] == 4
