"""Column expressions: splitting, IPv4 encodings, directory names, cell cutting."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from iplens.functions import (
    block24_start,
    cut_cell,
    dir_month_part,
    dir_year_part,
    in_month,
    ipv4_to_long,
    ipv4_to_long_strict,
    is_private_ipv4,
    month_glob,
    split_keep_inner,
)
from iplens.functions.locations import city_of, location_parts, region_of


def _one(spark, value, expr, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize(
    "text, delim, parts",
    [
        ("a,b", ",", ["a", "b"]),
        ("VN,", ",", ["VN"]),
        (",VN", ",", ["", "VN"]),
        ("Hue,,VN", ",", ["Hue", "", "VN"]),
        (",", ",", []),
        (",,,", ",", []),
        ("", ",", [""]),
        ("b  c ", " ", ["b", "", "c"]),
        ("   ", " ", []),
        (" a", " ", ["", "a"]),
        ("A\tb", " ", ["A\tb"]),
        ("1.2.3.4..", ".", ["1", "2", "3", "4"]),
        (None, ",", None),
    ],
)
def test_split_drops_only_trailing_empties(spark, text, delim, parts):
    assert _one(spark, text, lambda c: split_keep_inner(c, delim)) == parts


LENIENT = [
    ("0.0.0.0", 0),
    ("8.8.8.8", 134744072),
    ("255.255.255.255", 4294967295),
    ("10.0.0.0", 167772160),
    ("10.255.255.255", 184549375),
    ("172.16.0.0", 2886729728),
    ("172.31.255.255", 2887778303),
    ("192.168.0.0", 3232235520),
    ("192.168.255.255", 3232301055),
    ("010.0.0.1", 167772161),
    ("1.2.3", 16909056),
    ("1.2.3.4.5", 16909060),
    ("256.0.0.1", 4294967297),
    ("1.2.3.4.", 16909060),
    ("00000000001.0.0.0", 16777216),
    ("2147483647.0.0.0", 2147483647 * 16777216),
    ("2147483648.0.0.0", None),
    ("7", 7 * 16777216),
    ("::1", None),
    ("1..2.3", None),
    ("", None),
    (" 1.2.3.4", None),
    ("1.2.3.4 ", None),
    ("+1.2.3.4", None),
    ("1.2.3.-4", None),
    ("...", None),
    ("١.2.3.4", None),  # Arabic-Indic digit one: not an ASCII digit
    (None, None),
]


@pytest.mark.parametrize("ip, expected", LENIENT)
def test_lenient_ipv4(spark, ip, expected):
    assert _one(spark, ip, ipv4_to_long) == expected


STRICT = [
    ("8.8.8.8", 134744072),
    ("255.255.255.255", 4294967295),
    ("010.0.0.1", 167772161),
    ("1.2.3.4.", 16909060),
    ("1.2.3", None),
    ("1.2.3.4.5", None),
    ("256.0.0.1", None),
    ("0001.2.3.4", None),
    ("::1", None),
    ("", None),
    ("1.2.3.4 ", None),
    (None, None),
]


@pytest.mark.parametrize("ip, expected", STRICT)
def test_strict_ipv4(spark, ip, expected):
    assert _one(spark, ip, ipv4_to_long_strict) == expected


def test_strict_agrees_with_lenient_where_defined(spark):
    rows = [(ip,) for ip, _ in LENIENT + STRICT]
    df = spark.createDataFrame(rows, "v string").select(
        ipv4_to_long("v").alias("a"), ipv4_to_long_strict("v").alias("b")
    )
    assert df.where("b IS NOT NULL AND (a <> b OR b < 0 OR b > 4294967295)").count() == 0


@pytest.mark.parametrize(
    "value, private",
    [
        (167772159, False), (167772160, True), (184549375, True), (184549376, False),
        (2886729727, False), (2886729728, True), (2887778303, True), (2887778304, False),
        (3232235519, False), (3232235520, True), (3232301055, True), (3232301056, False),
        (2130706433, False),  # loopback passes
        (4294967297 + 167772160, False), (-1, False),
    ],
)
def test_private_blocks_include_their_ends(spark, value, private):
    assert _one(spark, value, is_private_ipv4, "v bigint") is private


def test_block_start(spark):
    assert _one(spark, 16909060, block24_start, "v bigint") == 16909056


@pytest.mark.parametrize(
    "name, selected",
    [
        ("2018_07_01", True), ("2018_07_16", True), ("2018_07", True), ("2018_07_3", True), ("2018_07_", True),
        ("2018_070_1", False), ("2018_7_02", False), ("2018_08_01", False), ("2017_07_01", False),
        ("tmp", False), ("_2018_07", False), ("2018_07x", False),
    ],
)
def test_month_rule(spark, name, selected):
    assert _one(spark, name, lambda c: in_month(c, 2018, 7)) is selected


def test_month_rule_matches_the_split_definition(spark):
    names = ["2018_07_01", "2018_07", "2018_07_", "2018_070_1", "2018_7_02", "tmp", "2018__07", "2018_07__1", ""]
    df = spark.createDataFrame([(n,) for n in names], "v string")
    got = df.select(
        "v",
        in_month("v", 2018, 7).alias("by_prefix"),
        ((dir_year_part("v") == "2018") & (dir_month_part("v") == "07")).alias("by_split"),
    ).collect()
    for r in got:
        assert r["by_prefix"] == bool(r["by_split"]), r["v"]


def test_month_glob():
    assert month_glob("/logs/", 2018, 7) == ["/logs/2018_07", "/logs/2018_07_*"]


@pytest.mark.parametrize(
    "location, city, region",
    [
        ("Hue,Thua Thien,VN", "Hue", "Thua Thien"),
        ("Hanoi,VN", "Hanoi", "Hanoi"),
        ("Ward 1,Hue,Thua Thien,VN", "Ward 1", "Hue"),
        ("Hue, Thua Thien, VN", "Hue", " Thua Thien"),
        ("VN,", "VN", "VN"),
        (",VN", "", ""),
        (",", None, None),
    ],
)
def test_city_and_region(spark, location, city, region):
    row = spark.createDataFrame([(location,)], "v string").select(
        city_of(location_parts("v")).alias("c"), region_of(location_parts("v")).alias("r")
    ).first()
    assert (row["c"], row["r"]) == (city, region)


def test_cut_cell_counts_code_points(spark):
    long = "đ" * 150
    assert _one(spark, long, lambda c: cut_cell(c, 100)) == "đ" * 97 + "..."
    assert _one(spark, "x" * 100, lambda c: cut_cell(c, 100)) == "x" * 100
    assert _one(spark, None, lambda c: cut_cell(c, 100)) is None


def _py_split(s: str, delim: str) -> list[str]:
    if s == "":
        return [""]
    parts = s.split(delim)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def _py_lenient(ip: str):
    parts = _py_split(ip, ".")
    if not parts or any(p == "" or not all(c in "0123456789" for c in p) or int(p) > 2147483647 for p in parts):
        return None
    r = 0
    for i, p in enumerate(parts, start=1):
        r = int(r + int(p) * 256.0 ** (4 - i))
    return r


def _py_strict(ip: str):
    parts = _py_split(ip, ".")
    if len(parts) != 4 or any(not (1 <= len(p) <= 3) or not all(c in "0123456789" for c in p) for p in parts):
        return None
    vals = [int(p) for p in parts]
    return None if max(vals) > 255 else vals[0] * 16777216 + vals[1] * 65536 + vals[2] * 256 + vals[3]


def test_encoders_and_split_match_plain_python_on_random_strings(spark):
    import random

    rng = random.Random(11)
    alphabet = ["0", "1", "2", "5", "9", "25", "255", "256", "007", ".", ".", ".", " ", "+", "-", "١", "x", ","]
    samples = {"".join(rng.choice(alphabet) for _ in range(rng.randint(0, 12))) for _ in range(3000)}
    samples |= {f"{rng.randint(0, 300)}.{rng.randint(0, 300)}.{rng.randint(0, 300)}.{rng.randint(0, 300)}" for _ in range(500)}
    rows = sorted(samples)
    df = spark.createDataFrame([(s,) for s in rows], "v string").select(
        "v",
        ipv4_to_long("v").alias("lenient"),
        ipv4_to_long_strict("v").alias("strict"),
        split_keep_inner("v", ".").alias("dots"),
        split_keep_inner("v", ",").alias("commas"),
    )
    for r in df.collect():
        s = r["v"]
        assert r["lenient"] == _py_lenient(s), s
        assert r["strict"] == _py_strict(s), s
        assert r["dots"] == _py_split(s, "."), s
        assert r["commas"] == _py_split(s, ","), s


def test_csv_field_reads_long_quoted_fields_as_the_csv_module_does(spark):
    import csv
    import io
    import random

    from iplens.functions.strings import csv_field

    pick = random.Random(4)
    rows = [["a", "x" * 100_000, "b"], ["a", '"' * 50_000, "b"]]
    rows += [["".join(pick.choices('ab", ', k=pick.randrange(6))) for _ in range(3)] for _ in range(200)]
    lines = []
    for row in rows:
        out = io.StringIO()
        csv.writer(out, lineterminator="").writerow(row)
        lines.append((out.getvalue(),))
    df = spark.createDataFrame(lines, "line string").select(*[csv_field("line", n).alias(f"f{n}") for n in (1, 2, 3)])
    assert [list(r) for r in df.collect()] == rows
