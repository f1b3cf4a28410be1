"""Token counts, fill-in-the-middle examples and importance resampling against libraries and brute force, on made-up rows."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from iplens.llm.fill_in_middle import MiddleLast, fill_in_middle, original_text
from iplens.llm.resampling import Importance, resample
from iplens.llm.token_counts import PrefixCounter, chars_within, token_count, tokens_of_first, with_prefix_tokens

SCHEMA = "doc_id long, text string, n int, weight string, prefix_tokens int"
ODD_TEXTS = [
    None, "", " ", "  \n two  gaps\n\n here ", "we've, they'll 're 'r 'v", "A<|endoftext|>  <|endoftext|>b <|endof", "ü" * 3000, "日本語 🙂🏽 ٣½",
    "<P> in a text", "a<", "S>b<M", "Ᲊ\U000105c0 ꟎1꟏ new letters", "same " * 400,
]


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def docs(spark):
    pick = random.Random(4)
    words = ["the", "of", "Straße", "x1", "anti", "disestablish", "it's", "—", "end."]
    texts = ODD_TEXTS + [" ".join(pick.choices(words, k=pick.randrange(60))) for _ in range(150)]
    rows = [(n, text, n, "w", n) for n, text in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[40], (None, texts[30], 0, None, None), (None, None, None, None, None)], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_every_prefix_has_the_tokens_of_the_library(vocabulary):
    with open(vocabulary, "rb") as file:
        counter = PrefixCounter(file.read(), kept=500)
    library, pick = Tokenizer.from_file(vocabulary), random.Random(5)
    count = lambda text: len(library.encode(text, add_special_tokens=False).ids)
    alphabets = ["ab '", "the in'revll", " \n\t'st", "aeioust", "éèß ", "!#$-='re", "日本語 ", "　 \xa0a", "\x1c\x85​﻿ a", "🙂👍🏽 1½"]
    texts = ["".join(pick.choices(pick.choice(alphabets), k=pick.randrange(1, 25))) for _ in range(800)]
    texts += [f"{text}<|endoftext|>{text} <|endoftext|><|endoftext|>  b" for text in texts[:80]] + [t for t in ODD_TEXTS if t and len(t) < 100]
    for text in texts:
        assert counter.counts(text).tolist() == [count(text[:n]) for n in range(len(text) + 1)], text


def test_counts_answer_cuts_and_budgets(docs, empty, vocabulary):
    library = Tokenizer.from_file(vocabulary)
    count = lambda text: len(library.encode(text, add_special_tokens=False).ids)
    counted = with_prefix_tokens(docs, vocabulary)
    assert sorted(counted.columns) == sorted(docs.columns)
    rows = counted.select("text", token_count(), tokens_of_first(F.lit(30)), chars_within(F.lit(12)), chars_within(F.lit(-1))).collect()
    assert len(rows) == docs.count()
    for text, total, of_first, within, none in rows:
        text = text or ""
        assert (total, of_first, none) == (count(text), count(text[:30]), None)
        assert count(text[:within]) <= 12
        assert within == len(text) or all(count(text[:n]) > 12 for n in range(within + 1, min(len(text), within + 40) + 1))
    assert with_prefix_tokens(empty, vocabulary).count() == 0


def test_middles_go_last_and_come_back(docs, empty):
    made = fill_in_middle(docs).withColumn("restored", original_text())
    rows = made.collect()
    assert len(rows) == docs.count() and set(docs.columns) <= set(made.columns)
    for row in rows:
        text = row["text"] or ""
        draw = sha256(f"1:{'' if row['doc_id'] is None else row['doc_id']}".encode()).hexdigest()
        h = [int(draw[k : k + 8], 16) for k in range(0, 32, 8)]
        first, second = sorted((h[0] % (len(text) + 1), h[1] % (len(text) + 1)))
        prefix, middle, suffix = text[:first], text[first:second], text[second:]
        if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
            want = ("plain", None, None, text)
        elif h[3] % 100 < 20:
            want = ("spm", first, second - first, f"<S>{suffix}<P>{prefix}<M>{middle}")
        else:
            want = ("psm", first, second - first, f"<P>{prefix}<S>{suffix}<M>{middle}")
        assert (row["form"], row["prefix_units"], row["middle_units"], row["output"]) == want
        assert row["n"] == len(text) and row["restored"] == text
    assert {row["form"] for row in rows} == {"plain", "psm", "spm"}
    assert fill_in_middle(empty).count() == 0


def test_texts_can_be_cut_between_words():
    rule = MiddleLast(unit=r"\s*\S+", percent=100, suffix_first=0)
    n, form, prefix, middle, output = rule.rearranged(3, "one two  three four")
    assert (n, form) == (4, "psm") and output.count(" ") == 4 and 0 <= prefix + middle <= 4
    assert rule.rearranged(3, "ends in a space ")[:2] == (None, "plain")
    with pytest.raises(ValueError):
        MiddleLast(markers=("<P>", "<P>>", "<M>"))


@pytest.mark.parametrize("longest_run", [1, 2])
def test_drawn_documents_match_brute_force(spark, docs, empty, longest_run):
    rule = Importance(longest_run=longest_run, buckets=50, percent=30)
    target = [("The Straße—of x1; the end",), (None,), ("it's anti",)]

    def words(text):
        lower = "".join(c.lower() if c.isascii() else c for c in text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)

    def features(text):
        found = words(text)
        return [crc32(" ".join(found[n : n + k]).encode()) % 50 for k in range(1, longest_run + 1) for n in range(len(found) - k + 1)]

    rows = docs.select("doc_id", "text").collect()
    own, wanted = Counter(b for r in rows for b in features(r["text"])), Counter(b for (text,) in target for b in features(text))
    gain = {
        b: math.floor(1000 * math.log((wanted[b] + 1) * (own.total() + 50) / ((own[b] + 1) * (wanted.total() + 50)))) for b in range(50)
    }
    want = []
    for doc_id, text in rows:
        h = int(sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in features(text))
        want.append([doc_id, len(features(text)), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None, len(words(text))])
    able = sorted((r for r in want if r[5] >= 20), key=lambda r: (-r[3], math.inf if r[0] is None else r[0]))
    for place, row in enumerate(able[: 30 * len(able) // 100]):
        row[4] = place + 1
    order = lambda row: tuple(-1 if value is None else value for value in row)
    got = resample(docs, spark.createDataFrame(target, "text string"), rule)
    assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert sorted((tuple(r) for r in got.collect()), key=order) == sorted((tuple(r[:5]) for r in want), key=order)
    assert resample(empty, docs).count() == 0
    assert resample(docs, empty).count() == docs.count()
