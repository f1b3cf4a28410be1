"""Exact token counts of every prefix of a text, for byte-level BPE.

The last token of a prefix is the one token that ends there and that no merge would
ever join with the token before it.  So one pass over the bytes gives the number of
tokens of each prefix from that of a shorter one.  Counts are kept for every prefix,
in code points, and answer how many tokens a cut text has, or how much of it fits
into a budget, without encoding anything again.

The vocabulary is a ``tokenizers`` JSON file of the byte-level BPE kind.  Its special
strings count as one token wherever a text holds them, as that library does by default.
"""

from __future__ import annotations

import json
from array import array
from collections.abc import Iterator
from itertools import accumulate
from operator import sub

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from iplens.llm.byte_pairs import SPLIT_PATTERN, TokenEnds, part_finder
from iplens.llm.tables import read_file
from iplens.llm.workers import in_slices, list_column, remembered

KEPT_PARTS = 400_000
COUNTS = "prefix_tokens"
# Bytes that stand for themselves in the vocabulary; the others are numbered from 256 on.
PRINTABLE = (*range(33, 127), *range(161, 173), *range(174, 256))


def byte_alphabet() -> dict[str, int]:
    """The byte that each character of the vocabulary stands for."""
    others = [b for b in range(256) if b not in PRINTABLE]
    return {chr(b): b for b in PRINTABLE} | {chr(256 + n): b for n, b in enumerate(others)}


class Merges(TokenEnds):
    """The merges of a vocabulary; tokens are numbered by the merge that makes them, after the 256 bytes."""

    def __init__(self, merges: list[tuple[str, str]]) -> None:
        alphabet = byte_alphabet()
        number = dict(alphabet)
        self.halves: list[tuple[int, int]] = [(b, b) for b in range(256)]
        self.merged: dict[tuple[int, int], int] = {}
        self.tokens = {bytes([b]): b for b in range(256)}
        for left, right in merges:
            pair, token = (number[left], number[right]), len(self.halves)
            number.setdefault(left + right, token)
            self.merged[pair] = token
            self.halves.append(pair)
            # Earlier merges may tear these bytes apart, so that the token never arises.
            if self.stay_apart(*pair, token):
                self.tokens[bytes(alphabet[char] for char in left + right)] = token
        super().__init__(self.tokens)

    def token_of(self, part: bytes) -> int | None:
        return self.tokens.get(part)

    def stay_apart(self, left: int, right: int, before: int | None = None) -> bool:
        """Whether no merge, or none earlier than ``before``, joins bytes of two neighbouring tokens.

        Takes the merges inside both tokens back, the latest first.  A merge across the
        border wins if it comes before the one taken back last; of equal ones the left wins.
        """
        before = len(self.halves) if before is None else before
        while True:
            if self.merged.get((left, right), before) < before:
                return False
            if left < 256 and right < 256:
                return True
            if left > right:
                before, left = left, self.halves[left][1]
            else:
                before, right = right + 1, self.halves[right][0]

    def prefix_counts(self, part: bytes) -> list[int]:
        """The number of tokens of each prefix of ``part``, the empty one included."""
        state, last, counts = self.start, [None], [0]
        for byte in part:
            state, ending = state[byte]
            for token, size in ending:
                before = last[-size]
                if before is None or self[before, token]:
                    break
            last.append(token)
            counts.append(counts[-size] + 1)
        return counts


class PrefixCounter(dict):
    """Counts the tokens of all prefixes of whole texts; remembers those of short parts."""

    def __init__(self, vocabulary: bytes, kept: int = KEPT_PARTS) -> None:
        rules = json.loads(vocabulary)
        splitter = rules["pre_tokenizer"] or {}
        if rules["normalizer"] or splitter.get("type") != "ByteLevel" or splitter["add_prefix_space"] or not splitter["use_regex"]:
            raise ValueError("not a byte-level BPE vocabulary without normalizer and prefix space")
        merges = [m.split(" ") if isinstance(m, str) else m for m in rules["model"]["merges"]]
        self.merges, self.kept = Merges(merges), kept
        self.special = [token["content"] for token in rules["added_tokens"]]
        self.find_special = regex.compile("|".join(map(regex.escape, self.special)) or "(?!)").search
        self.parts_of = part_finder(SPLIT_PATTERN)
        self.gaps = regex.compile(r"\s{2,}(?=\S)").finditer
        # Cut short, these are an apostrophe and a letter, each a part of its own.
        self.update({part: self.changes([1, 2, self.merges.prefix_counts(part.encode())[-1]]) for part in ("'re", "'ve", "'ll")})

    @staticmethod
    def changes(counts: list[int]) -> bytes:
        """What each further character adds to the count or takes from it, at most the length of a token."""
        return array("b", map(sub, counts, (0, *counts))).tobytes()

    def __missing__(self, part: str) -> bytes:
        coded = part.encode()
        counts = self.merges.prefix_counts(coded)[1:]
        if len(coded) > len(part):
            counts = [counts[end - 1] for end in accumulate(len(char.encode()) for char in part)]
        found = self.changes(counts)
        if len(self) < self.kept and len(part) < 40:
            self[part] = found
        if len(self.merges) > self.kept:
            self.merges.clear()
        return found

    def plain(self, text: str) -> np.ndarray:
        """Counts of a text in which no special string is complete."""
        counts = np.zeros(len(text) + 1, np.int32)
        np.cumsum(np.frombuffer(b"".join(map(self.__getitem__, self.parts_of(text))), np.int8), out=counts[1:])
        for gap in self.gaps(text):
            # Its last space belongs to what follows, but at the end of a prefix the gap is one part.
            counts[gap.end()] = counts[gap.start()] + sum(array("b", self[gap[0]]))
        return counts

    def counts(self, text: str) -> np.ndarray:
        """The number of tokens of the first 0, 1, 2, ... code points of ``text``."""
        found, done = [np.zeros(1, np.int32)], 0
        while special := self.find_special(text, done):
            # Until its last character it is a text like any other.
            open_counts = self.plain(text[done : special.end() - 1]) + found[-1][-1]
            found += [open_counts[1:], open_counts[special.start() - done, None] + 1]
            done = special.end()
        found.append(self.plain(text[done:])[1:] + found[-1][-1])
        return np.concatenate(found)


def with_prefix_tokens(docs: DataFrame, vocabulary_path: str, kept: int = KEPT_PARTS) -> DataFrame:
    """``docs`` with ``prefix_tokens``: the number of tokens of the first 0, 1, 2, ... code points of ``text``.

    A null text counts as empty, which has no tokens: ``[0]``.  Other columns, null ids and repeated rows
    stay as they are; a column of that name is replaced.  A worker remembers ``kept`` parts of texts.
    """
    spark = docs.sparkSession
    vocabulary = spark.sparkContext.broadcast(read_file(spark, vocabulary_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = remembered(("counter", kept, vocabulary.value), lambda: PrefixCounter(vocabulary.value, kept))
        for batch in in_slices(batches):
            counts = [counter.counts(text.as_py() or "") for text in batch.column("text")]
            yield batch.append_column(COUNTS, list_column(counts))

    return docs.drop(COUNTS).mapInArrow(run, docs.drop(COUNTS).schema.add(COUNTS, ArrayType(IntegerType())))


def token_count(counts: str | Column = COUNTS) -> Column:
    """Tokens of the whole text."""
    return F.element_at(counts, -1)


def tokens_of_first(chars: Column, counts: str | Column = COUNTS) -> Column:
    """Tokens of a text cut after ``chars`` code points; of all of it if it is shorter."""
    return F.get(counts, F.least(chars, F.size(counts) - 1))


def chars_within(budget: Column, counts: str | Column = COUNTS) -> Column:
    """The most code points whose tokens stay within ``budget``; null if that is negative."""
    return F.array_max(F.transform(counts, lambda tokens, chars: F.when(tokens <= budget, chars)))
