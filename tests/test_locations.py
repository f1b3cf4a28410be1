"""The IP location job on hand-made ad-log rows, under both conflict rules and any cap."""

from __future__ import annotations

import itertools
import random

import pytest

from iplens.plans import locations as L

SCHEMA = "ip string, src string, location string"

# Made-up ad-log rows; each pins one rule of the job.
ROWS = [
    ("1.1.1.1", "a", "Hue,Thua Thien,VN"),
    ("1.1.1.1", "a", "Hue,Thua Thien,VN"),  # exact copy, removed before counting
    ("2.2.2.2", "a", "Hanoi,VN"),  # two parts: city and region alike
    ("3.3.3.3", "a", "Vinh,Nghe An,VN"),  # same region, different city: conflict
    ("3.3.3.3", "a", "Cua Lo,Nghe An,VN"),
    ("4.4.4.4", "a", "Vinh,Nghe An,VN"),  # same key twice, same city
    ("4.4.4.4", "b", "Vinh,Nghe An,VN"),
    ("5.5.5.5", "a", "Vinh,Nghe An,VN"),  # two regions: both kept
    ("5.5.5.5", "a", "Hue,Thua Thien,VN"),
    ("6.6.6.6", "a", "Hanoi,VN"),  # three distinct rows: noisy
    ("6.6.6.6", "b", "Hanoi,VN"),
    ("6.6.6.6", "c", "Hanoi,VN"),
    ("7.7.7.7", "a", "VN"),  # one part: rejected
    ("7.7.7.7", "b", "VN,"),  # one part after dropping the trailing empty part
    ("7.7.7.7", "c", "Hanoi,VN"),  # rejected rows do not count toward the cap
    ("", "a", "Hanoi,VN"),  # empty IP
    ("10.0.0.0", "a", "Hanoi,VN"),  # private
    ("172.31.255.255", "a", "Hanoi,VN"),  # private
    ("192.168.0.1", "a", "Hanoi,VN"),  # private
    ("172.32.0.0", "a", "Hanoi,VN"),  # first address past the private block
    ("127.0.0.1", "a", "Hanoi,VN"),  # loopback is not filtered
    ("8.8.8.8", "a", "Hue, Thua Thien, VN"),  # region keeps its leading space
    ("9.9.9.9", "a", "Ward 1,Hue,Thua Thien,VN"),  # ward first: region is part 2
    (None, "a", "Hanoi,VN"),
    ("11.1.1.1", "a", None),
    ("::1", "a", "Hanoi,VN"),
    ("12.1.1.1", "a", ","),  # no parts: counts toward the cap, never placed
    ("13.1.1.1", "a", ",VN"),  # empty region
    ("14.1.1.1", "a", "Hue,,VN"),  # empty region
    ("15.1.1.1", "a", "Vinh,Nghe An,VN"),  # an empty-region row still counts toward the cap
    ("15.1.1.1", "b", "Hue,,VN"),
    ("15.1.1.1", "c", "Hue,,VN"),
]


def _table(spark, rows, cap=2, conflict="any_repeat"):
    valid = L.valid_distinct_rows(spark.createDataFrame(rows, SCHEMA))
    return sorted(tuple(r) for r in L.ip_location_table(valid, cap, conflict).collect())


def test_any_repeat_rule(spark):
    assert _table(spark, ROWS) == sorted([
        ("1.1.1.1", "Hue", "Thua Thien"),
        ("2.2.2.2", "Hanoi", "Hanoi"),
        ("5.5.5.5", "Vinh", "Nghe An"),
        ("5.5.5.5", "Hue", "Thua Thien"),
        ("7.7.7.7", "Hanoi", "Hanoi"),
        ("172.32.0.0", "Hanoi", "Hanoi"),
        ("127.0.0.1", "Hanoi", "Hanoi"),
        ("8.8.8.8", "Hue", " Thua Thien"),
        ("9.9.9.9", "Ward 1", "Hue"),
    ])


def test_city_differs_rule_also_keeps_agreeing_repeats(spark):
    table = _table(spark, ROWS, conflict="city_differs")
    assert ("4.4.4.4", "Vinh", "Nghe An") in table
    assert set(_table(spark, ROWS)) < set(table)
    assert not any(r[0] == "3.3.3.3" for r in table)


def test_reasons_are_counted_once_each(spark):
    counts = {r["reason"]: r["n_rows"] for r in L.rejects_by_reason(spark.createDataFrame(ROWS, SCHEMA)).collect()}
    assert counts == {"valid": 22, "one_part_location": 2, "empty_ip": 1, "private_ip": 3, "null_ip": 1,
                      "null_location": 1, "bad_ip": 1}


def test_key_totals(spark):
    valid = L.valid_distinct_rows(spark.createDataFrame(ROWS, SCHEMA))
    row = L.location_key_count(valid).first()
    assert row["keys"] == row["conflicts"] + row["output_rows"]
    assert (row["output_rows"], row["noisy_ips"]) == (9, 2)


def _brute_table(rows, cap, conflict):
    """The job's rules written row by row in plain Python."""
    def split(s, delim=","):
        parts = s.split(delim)
        while parts and parts[-1] == "":
            parts.pop()
        return parts if s != "" else [""]

    def lenient(ip):
        parts = split(ip, ".") if ip else []
        if not parts or any(not p.isascii() or not p.isdigit() or int(p) > 2147483647 for p in parts):
            return None
        r = 0
        for i, p in enumerate(parts, start=1):
            r = int(r + int(p) * 256.0 ** (4 - i))
        return r

    def private(v):
        return any(lo <= v <= hi for lo, hi in [(167772160, 184549375), (2886729728, 2887778303),
                                                 (3232235520, 3232301055)])

    valid = []
    for row in set(rows):
        ip, _, loc = row
        if ip is None or loc is None or len(split(loc)) == 1 or ip == "":
            continue
        v = lenient(ip)
        if v is None or private(v):
            continue
        valid.append(row)
    per_ip = {}
    for row in valid:
        per_ip.setdefault(row[0], []).append(row)
    keys = {}
    for ip, rs in per_ip.items():
        if len(rs) > cap:
            continue
        for _, _, loc in rs:
            parts = split(loc)
            if not parts:
                continue
            region = parts[1] if len(parts) > 2 else parts[0]
            if region == "":
                continue
            keys.setdefault((ip, region), []).append(parts[0])
    out = []
    for (ip, region), cities in keys.items():
        if conflict == "any_repeat" and len(cities) == 1 or conflict == "city_differs" and len(set(cities)) == 1:
            out.append((ip, cities[0], region))
    return sorted(out)


@pytest.mark.parametrize("cap, conflict", list(itertools.product([1, 2, 3, 5], ["any_repeat", "city_differs"])))
def test_random_rows_match_brute_force(spark, cap, conflict):
    rng = random.Random(cap * 10 + len(conflict))
    ips = ["1.1.1.1", "2.2.2.2", "3.3.3.3", "4.4.4.4", "010.1.1.1", "10.1.1.1", "1.2.3", "5.5.5.5.5", "6.6.6.6"]
    locs = ["A,R1,VN", "B,R1,VN", "A,R2,VN", "C,VN", "VN", ",", ",VN", "A,,VN", "W,A,R1,VN"]
    rows = [(rng.choice(ips), rng.choice("abc"), rng.choice(locs)) for _ in range(60)]
    assert _table(spark, rows, cap, conflict) == _brute_table(rows, cap, conflict)


def test_cap_paths_agree(spark):
    valid = L.valid_distinct_rows(spark.createDataFrame(ROWS, SCHEMA))
    small = sorted(tuple(r) for r in L.resolved_keys(valid, 2).collect())
    # cap 3 takes the count-and-join path; on rows with at most 2 per IP it must agree with cap 2
    capped = L.capped_rows(valid, 2).drop("n_rows")
    general = sorted(tuple(r) for r in L.resolved_keys(capped, 3).collect())
    assert small == general


def test_location_table_changes(spark):
    old = spark.createDataFrame([("1", "A", "R"), ("2", "B", "R"), ("3", "C", "R")], "ip string, city_name string, region_name string")
    new = spark.createDataFrame([("1", "A", "R"), ("2", "X", "R"), ("4", "D", "R")], "ip string, city_name string, region_name string")
    got = sorted(tuple(r) for r in L.location_table_changes(old, new).collect())
    assert got == [("2", "R", "changed", "B", "X"), ("3", "R", "removed", "C", None), ("4", "R", "added", None, "D")]


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_sort_by_ip_numbers_the_capped_rows_in_ip_order(spark, folder):
    from conftest import data_dir
    from iplens.plans import standard as S

    root = str(data_dir() / folder)
    got = S.sort_by_ip(spark, root).collect()
    capped = S.capped_dsp_rows(spark, root).select("ip", "src", "location", "request_id").collect()
    assert sorted((tuple(r)[1:] for r in got), key=repr) == sorted((tuple(r) for r in capped), key=repr)
    assert sorted(r["pos"] for r in got) == list(range(1, len(got) + 1))
    by_pos = [r["ip"] for r in sorted(got, key=lambda r: r["pos"])]
    assert by_pos == sorted(by_pos)
