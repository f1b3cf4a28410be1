"""Corpus operators against brute force, round trips and held-out labels, on small made-up tables with odd rows."""

from __future__ import annotations

import os
import random
from html import unescape

import numpy as np
import pytest
import tiktoken

from iplens.llm.byte_pairs import SPLIT_PATTERN, Transducer, decode_tokens, decoded, encode_texts, parse_ranks
from iplens.llm.fingerprints import containment, distinct_runs, fingerprint, merge_fingerprints, resemblance
from iplens.llm.main_text import common_lines, main_texts
from iplens.llm.mixing import mix_sources, with_repetitions
from iplens.llm.near_documents import near_documents, one_of_each_class
from iplens.llm.near_vectors import MOST_TABLES, HammingTables, near_vectors, unit
from iplens.llm.quality import fit_quality
from iplens.llm.repeated_passages import cut_repeated_passages, without_repeated_passages
from iplens.llm.sharding import shard_by_bytes
from iplens.llm.url_rules import Rule, judge_urls
from iplens.operators.components import connected_components
from pyspark.sql import functions as F

WORDS = [f"w{n}" for n in range(400)]
# The last columns have names that operators also use for their own.
SCHEMA = "doc_id long, text string, source string, n_chars long, size int, component string"


def made_up_rows() -> list[tuple]:
    pick = random.Random(1)
    texts = [" ".join(pick.choices(WORDS, k=pick.choice([1, 4, 60, 120, 300]))) for _ in range(50)]
    passage = " ".join(pick.choices(WORDS, k=70))
    texts += [texts[2], texts[2], None, "", " \n ", "ü" * 50_000, "same " * 200]
    texts += [f"{' '.join(pick.choices(WORDS, k=20))}\n{passage} end{n}" for n in range(5)]
    for text in texts[:20]:
        words = text.split()
        words[len(words) // 2] = "edited"
        texts.append(" ".join(words))
    rows = [(n, t, pick.choice(["a", "b", None]), len(t or ""), n, "c") for n, t in enumerate(texts)]
    return [*rows, rows[3], (None, "an id is missing here", "a", 21, 0, None), (None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_rows(), SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def runs(text, length=5):
    words = (text or "").encode().split()
    return {tuple(words[n : n + length]) for n in range(max(1, len(words) - length + 1))} if words else set()


def test_near_documents_match_brute_force(docs, empty):
    rows = docs.select("doc_id", "text").collect()
    sets = [runs(r["text"]) for r in rows]
    alike = lambda a, b: a == b or len(a & b) >= 0.8 * len(a | b)
    want = sorted((r["doc_id"] or -1, sum(alike(s, t) for t in sets) - 1) for r, s in zip(rows, sets))
    assert sorted((r["doc_id"] or -1 if r["doc_id"] != 0 else -1, r["n_links"]) for r in near_documents(docs).collect()) == want
    kept = one_of_each_class(docs)
    assert kept.columns == docs.columns and kept.count() < docs.count()
    assert near_documents(kept).where("n_links > 0").count() == 0
    assert near_documents(empty).count() == 0


def test_every_class_keeps_one_row(spark):
    # Made-up texts; ids are missing or stand on several texts.
    one, two, three, four = (" ".join(f"{name}{n}" for n in range(100)) for name in "abcd")
    rows = [(5, one), (None, one), (None, two), (None, two + " more"), (None, two), (7, three), (7, four), (7, four), (8, three), (None, None), (9, "")]
    kept = one_of_each_class(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["text"] or " ")[0] for r in kept) == [" ", "a", "b", "c", "d"]
    assert sorted(r["doc_id"] or 0 for r in kept) == [0, 0, 0, 7, 7]


def test_components_of_chains_stars_and_loops(spark):
    edges = [(n, n + 1) for n in range(30)] + [(100, n) for n in range(101, 140)] + [(200, 200), (7, 5)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "node long, near long")).collect()}
    assert found == {n: 0 for n in range(31)} | {n: 100 for n in range(100, 140)}


def test_repeated_passages_match_brute_force(docs, empty):
    window, order = 50, lambda r: -1 if r["doc_id"] is None else r["doc_id"]
    first, want = {}, []
    rows = sorted(docs.select("doc_id", "text").collect(), key=order)
    for row in rows:
        words = (row["text"] or "").split()
        for n in range(len(words) - window + 1):
            first.setdefault(tuple(words[n : n + window]), order(row))
    for row in rows:
        words = (row["text"] or "").split()
        gone = set()
        for n in range(len(words) - window + 1):
            if first[tuple(words[n : n + window])] < order(row):
                gone |= set(range(n, n + window))
        want.append((order(row), len(words), len(gone), " ".join(w for n, w in enumerate(words) if n not in gone)))
    got = [(order(r), r["n_words"], r["n_removed"], r["kept"]) for r in without_repeated_passages(docs).collect()]
    assert sorted(got) == sorted(want)
    assert sum(w[2] for w in want) > 300
    assert cut_repeated_passages(docs).columns == docs.columns
    assert without_repeated_passages(empty).count() == 0 == cut_repeated_passages(empty).count()


def test_fingerprints_estimate_merge_and_contain(spark):
    pick = random.Random(2)
    words = pick.choices(WORDS, k=3000)
    one, part = " ".join(words), " ".join(words[:1500])
    df = spark.createDataFrame([(one, part, None)], "one string, part string, none string")
    a, b, none = (fingerprint(F.col(c)) for c in ("one", "part", "none"))
    row = df.select(resemblance(a, b), containment(b, a), distinct_runs(a), resemblance(a, none), resemblance(none, none)).first()
    assert abs(row[0] - 0.5) < 0.15 and row[1] > 0.75 and abs(row[2] - 2996) < 900 and row[3] == 0 and row[4] == 1
    parts = spark.createDataFrame([("k", part), ("k", " ".join(words[1496:])), ("k", part), ("e", None)], "key string, text string")
    merged = dict(merge_fingerprints(parts.select("key", fingerprint(F.col("text")).alias("fingerprint")), "key").collect())
    assert merged == {"k": df.select(a).first()[0], "e": []}


def test_quality_is_learned_from_other_documents(spark, empty):
    pick = random.Random(3)
    good = lambda: " ".join(pick.choices(WORDS, k=80)) + "."
    rows = [(n, good() if n % 4 else " ".join([pick.choice(WORDS) + "$$"] * 80), int(n % 4 > 0)) for n in range(800)]
    df = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = fit_quality(df.where("doc_id < 600"), df.where("doc_id < 600").select("doc_id", "quality"))
    held = df.where("doc_id >= 600").withColumn("score", model.score("text"))
    assert held.where("(score >= 0.3) = (quality = 1)").count() >= 196
    odd = spark.createDataFrame([(None,), ("",), ("x" * 10**6,)], "text string").select(model.score("text").alias("s"))
    assert odd.where("s BETWEEN 0 AND 1").count() == 3
    assert not fit_quality(empty, df.select("doc_id", "quality").limit(0)).weights.any()


def test_shards_are_even_and_slots_gapless(spark, docs, empty):
    rows = spark.range(4000).selectExpr("id doc_id", "IF(id % 3 = 0, 'one text that many rows share', repeat('y', int(id % 60))) text")
    for table, shards in ((rows, 8), (docs, 3)):
        got = shard_by_bytes(table, shards).toPandas()
        assert len(got) == table.count()
        assert all(sorted(group) == list(range(len(group))) for _, group in got.groupby("shard")["slot"])
    sizes = shard_by_bytes(rows, 8).groupBy("shard").agg(F.sum("size").alias("s")).agg(F.max("s") / F.min("s")).first()[0]
    assert sizes < 1.06 and shard_by_bytes(empty).count() == 0


def test_mix_meets_targets_and_limits(docs, empty):
    got = mix_sources(docs).toPandas()
    assert len(got) == docs.count() and got.times.max() <= 2
    sizes = got.groupby("source", dropna=False).agg(all=("size", "sum"), target=("target", "first"))
    assert sizes.target.sum() == pytest.approx(1.5 * sizes["all"].sum()) and (sizes.target <= 2 * sizes["all"] + 1e-6).all()
    taken = (got["size"] * got.times).groupby(got.source.fillna("none")).sum()
    targets = got.groupby(got.source.fillna("none")).target.first()
    assert (abs(taken - targets) <= 300).all()
    assert with_repetitions(docs).count() == got.times.sum() and with_repetitions(docs).columns == docs.columns
    assert mix_sources(empty).count() == 0


def test_tokens_equal_the_tiktoken_library(docs, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as file:
        ranks = parse_ranks(file.read())
    encoding = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoded = encode_texts(docs.select("doc_id", "text", F.col("text").alias("given")), path)
    assert all(r["ids"] == encoding.encode_ordinary(r["given"] or "") for r in encoded.collect())
    assert decode_tokens(encoded, path).where("text <> coalesce(given, '')").count() == 0
    pick, transducer = random.Random(5), Transducer(ranks, kept=2000, open_bytes=3)
    for _ in range(3000):
        part = "".join(pick.choices(pick.choice(["ab", "the in", "aeioust", "éèß", "!#$-=", "日本語"]), k=pick.randrange(1, 25)))
        assert list(transducer.encode(part.encode())) == encoding._encode_single_piece(part.encode())
    # A broken character, made up for the test, becomes one replacement mark.
    assert "".join(decoded([b"\xe6\x97", b"\xa5x\xe6"])) == "日x\ufffd"
    assert encode_texts(empty, path).count() == 0


def test_vectors_match_brute_force(spark):
    random_state = np.random.default_rng(6)
    base = random_state.normal(size=(3000, 32))
    rows = np.vstack([base, base[:400] + 0.15 * random_state.normal(size=(400, 32)), base[:50], np.repeat(base[:1], 200, axis=0)])
    units = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    want = (units @ units.T >= 0.95).sum(axis=1) - 1
    table = [(n, [float(x) for x in row]) for n, row in enumerate(rows)]
    table += [table[7], (9000, None), (9001, []), (9002, [0.0] * 32), (9003, [float("nan")] * 32), (9004, [None] * 32), (9005, [1.0, 2.0])]
    got = {r["vec_id"]: r for r in near_vectors(spark.createDataFrame(table, "vec_id long, embedding array<double>")).collect()}
    found = np.array([got[n]["n_links"] for n in range(len(rows))])
    assert (found <= want).all() and found.sum() >= 0.99 * want.sum() and want.sum() > 40_000
    assert (found == want).mean() >= 0.99
    assert all(got[n]["kept"] and got[n]["n_links"] == 0 for n in range(9000, 9006))


def test_vectors_without_an_own_id_are_compared(spark):
    rows = [
        (None, [1.0, 0.0, 0.0]), (None, [1.0, 0.1, 0.0]), (None, [0.0, 1.0, 0.0]), (None, [0.0, 1.0, -0.0]), (None, [0.0] * 3), (None, [0.0] * 2),
        (3, [1.0, 0.0, 0.1]), (4, [0.0, 0.0, 1.0]), (4, [0.0, 1.0, 0.1]), (5, [0.0, 0.1, 1.0]),
    ]
    found = near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    got = sorted((r["vec_id"] or 0, r["n_links"], r["component_id"] or 0, r["kept"]) for r in found)
    assert got == [
        (0, 0, 0, True), (0, 0, 0, True), (0, 1, 0, True), (0, 2, 0, False), (0, 2, 0, True),
        (3, 2, 0, False), (4, 1, 0, False), (4, 1, 4, True), (5, 1, 4, False),
    ]


def test_tables_for_very_many_vectors_find_the_links():
    random_state = np.random.default_rng(3)
    draw = lambda count: unit(random_state.normal(size=(count, 64)) + 12 / 8)
    ones = draw(10_000)
    model = HammingTables(ones, 2**36, 0.95, 0.998)
    noise = random_state.normal(size=ones.shape)
    noise = unit(noise - (noise * ones).sum(axis=1, keepdims=True) * ones)
    one, other = model.bits(ones), model.bits(0.95 * ones + np.sqrt(1 - 0.95**2) * noise)
    found = (model.buckets(one) == model.buckets(other)).any(axis=1) & ((one != other).sum(axis=1) <= model.radius)
    assert len(model.tables) <= MOST_TABLES and found.mean() >= 0.995


def test_page_text_and_shared_lines(spark):
    # Made-up pages.
    page = lambda body: f"<html><head><title>t</title></head><body><nav>menu</nav>{body}<div class='cookie-notice'>ok?</div></body></html>"
    table = [
        (1, "http://a.org/x/1", page("<article><h1>Head</h1><p>one &amp; <b>two</b><br>three<script>x</script></article>")),
        (2, "http://b.org/x/1", page("<div>All rights</div><p>first own text</p>")),
        (3, "http://b.org/x/2", page("<div>All rights</div><p>second\n own text</p>")),
        (4, None, None), (5, "no address", ""), (6, "http://c.org", "<p>open <b>tags"),
    ]
    got = {r["page_id"]: r["text"] for r in main_texts(spark.createDataFrame(table, "page_id long, url string, html string")).collect()}
    assert got == {1: "Head one & two three", 2: "first own text", 3: "second own text", 4: "", 5: "", 6: "open tags"}
    assert common_lines(list("abcbd"), list("xbcd")) == {1, 2, 4} and unescape("&amp;") == "&"


def test_copies_of_a_page_keep_their_text(spark):
    # Made-up pages.
    rows = [(n, f"http://a.org/{n:03}", f"<p>Rights of a</p><p>text {n // 3}</p>") for n in range(30)]
    rows += [(100 + n, f"http://b.org/{n:03}", "<p>Rights of b</p><p>one</p>") for n in range(300)]
    rows += [(400, "http://b.org/x", "<p>Rights of b</p><p>two</p>"), (401, "http://c.org/1", "<p>alone</p>"), (402, "http://c.org/1/print", "<p>alone</p>")]
    want = {n: f"text {n // 3}" for n in range(30)} | {100 + n: "one" for n in range(300)} | {400: "two", 401: "alone", 402: "alone"}
    found = main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert len(found) == len(rows) and {r["page_id"]: r["text"] for r in found} == want


def test_pages_at_the_ends_of_a_part_are_compared(spark):
    # Made-up pages, few to a task, so most stand at an end of its part.
    rows = [(n, f"http://{'abc'[n // 14]}.org/{n:03}", f"<p>Rights of {'abc'[n // 14]}</p><p>text {n // 5}</p>") for n in range(42)]
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, "false")
    try:
        for parts in ("1", "8", "40"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            found = main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
            assert sorted((r["page_id"], r["text"]) for r in found) == [(n, f"text {n // 5}") for n in range(42)]
    finally:
        spark.conf.unset(setting)
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_longest_site_rule_wins(spark):
    urls = [None, "org/x", "HTTP://News.Example.ORG/en/12?q", "http://example.org/en/2", "http://notexample.org#/en/1", "http://x.net/ads/1", "s://org"]
    df = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = [Rule("allow", "org/"), Rule("block", "example.org/en/1")]
    got = [(r["host"], r["path"], r["rule"], r["verdict"]) for r in judge_urls(df, rules).orderBy("page_id").collect()]
    assert got == [
        ("", "", None, "allow"), ("", "", None, "allow"), ("news.example.org", "/en/12", "example.org/en/1", "block"),
        ("example.org", "/en/2", "org/", "allow"), ("notexample.org", "", None, "allow"), ("x.net", "/ads/1", None, "block"), ("org", "", None, "allow"),
    ]
