"""Byte-level BPE as a finite-state transducer, and streaming decoding.

A sequence of tokens is the BPE encoding of its bytes exactly if every two
neighbours *stay apart*: encoding their joined bytes gives the same two tokens.
So the last token of each prefix follows from the tokens before it, and bytes can
be read one at a time.  The transducer's state is the end of the bytes read that a
later token could begin with; states and steps are made when first reached.  Tokens
leave it as soon as no further byte can change them, which a bounded number of bytes tells.

Ranks come from a file of lines ``base64-token rank``.  A part of the text that
is a token as a whole stays one token, and no special tokens are recognised.
"""

from __future__ import annotations

import base64
import codecs
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType
from tokenizers.pre_tokenizers import ByteLevel

from iplens.llm.tables import read_file
from iplens.llm.workers import in_slices, list_column, remembered

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
KEPT_PARTS = 400_000
OPEN_BYTES = 2_000
DECODED_AT_ONCE = 65_536


class Endings(dict):
    """A state: for each next byte, the state after it and the tokens that end with it, longest first.

    The state stands for the longest end of the bytes read that some token begins with.  Its steps
    are worked out when first taken, so there are never more states than beginnings of tokens.
    """

    __slots__ = ("read", "rules")

    def __init__(self, read: bytes, rules: TokenEnds) -> None:
        self.read, self.rules = read, rules

    def __missing__(self, byte: int) -> tuple[Endings, tuple[tuple[int, int], ...]]:
        ends = [bytes((*self.read[begin:], byte)) for begin in range(len(self.read) + 1)]
        tokens = tuple((token, len(end)) for end in ends if (token := self.rules.token_of(end)) is not None)
        self[byte] = self.rules.state(next((end for end in ends if end in self.rules.beginnings), b"")), tokens
        return self[byte]


class TokenEnds(dict):
    """The states of a vocabulary, and for pairs of neighbouring tokens whether they stay apart."""

    def __init__(self, tokens: Iterable[bytes]) -> None:
        self.beginnings = {token[:size] for token in tokens for size in range(1, len(token))}
        self.states: dict[bytes, Endings] = {}
        self.start = self.state(b"")

    def state(self, read: bytes) -> Endings:
        if read not in self.states:
            self.states[read] = Endings(read, self)
        return self.states[read]

    def token_of(self, part: bytes) -> int | None:
        """The token with these bytes, if merges ever make it."""
        raise NotImplementedError

    def stay_apart(self, left: int, right: int) -> bool:
        raise NotImplementedError

    def __missing__(self, pair: tuple[int, int]) -> bool:
        self[pair] = apart = self.stay_apart(*pair)
        return apart


class Transducer(TokenEnds):
    """Encodes one part of a text after another, a byte at a time."""

    def __init__(self, ranks: dict[bytes, int], kept: int = KEPT_PARTS, open_bytes: int = OPEN_BYTES) -> None:
        super().__init__(ranks)
        self.ranks, self.kept_pairs, self.open_bytes = ranks, kept * 5 // 8, open_bytes
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.longest = max(map(len, ranks))
        self.halves: dict[int, tuple[int, int] | None] = {}

    def token_of(self, part: bytes) -> int | None:
        token = self.ranks.get(part)
        return token if token is not None and self.split(token) is not None else None

    def split(self, rank: int) -> tuple[int, int] | None:
        """The two tokens last merged into this one; itself twice for a byte, none if merges never make it."""
        if rank not in self.halves:
            parts = [self.ranks[bytes([b])] for b in self.tokens[rank]]
            while len(parts) > 2:
                merges = [self.ranks.get(self.tokens[a] + self.tokens[b], rank) for a, b in zip(parts, parts[1:])]
                lowest = min(merges)
                if lowest == rank:
                    break
                at = merges.index(lowest)
                parts[at : at + 2] = [lowest]
            self.halves[rank] = (rank, rank) if len(parts) == 1 else tuple(parts) if len(parts) == 2 else None
        return self.halves[rank]

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether no merge ever crosses the border between two neighbouring tokens.

        Undoes their merges from the last one back.  Two pieces touch at the border
        until one of them is merged away; a merge across it wins if it comes before
        that.  Equal ranks merge from the left.
        """
        until = (len(self.ranks) + max(left, right), 0)
        while True:
            across = self.ranks.get(self.tokens[left] + self.tokens[right])
            if across is not None and (across, 1) < until:
                return False
            whole_left, whole_right = len(self.tokens[left]) == 1, len(self.tokens[right]) == 1
            if whole_left and whole_right:
                return True
            if whole_left or (not whole_right and right >= left):
                until, right = (right, 2), self.split(right)[0]
            else:
                until, left = (left, 0), self.split(left)[1]

    def settled(self, sizes: list[int]) -> int:
        """The last border that the encodings of all longer texts share.

        Any later token begins within the last bytes, as many as the longest token has.  Their ways back meet there.
        """
        place = len(sizes) - 1
        ways = set(range(max(place + 1 - self.longest, 0), place + 1))
        while len(ways) > 1:
            if place in ways:
                ways.remove(place)
                ways.add(place - sizes[place])
            place -= 1
        return ways.pop()

    @staticmethod
    def back(end: int, last: list[int | None], sizes: list[int]) -> list[int]:
        """The tokens of the first ``end`` open bytes, read from their end."""
        out = []
        while end:
            out.append(last[end])
            end -= sizes[end]
        return out[::-1]

    def encode(self, part: bytes) -> list[int]:
        if part in self.ranks:
            return [self.ranks[part]]
        if len(self) > self.kept_pairs:
            self.clear()
        # For each number of open bytes the last token and its size; before the first one none, or the last settled token.
        state, last, sizes, out, most = self.start, [None], [0], [], self.open_bytes
        for byte in part:
            state, ending = state[byte]
            for token, size in ending:
                before = last[-size]
                if before is None or self[before, token]:
                    break
            last.append(token)
            sizes.append(size)
            if len(last) > most:
                border = self.settled(sizes)
                out += self.back(border, last, sizes)
                del last[:border], sizes[:border]
                most = len(last) + self.open_bytes
        return out + self.back(len(last) - 1, last, sizes)


class Parts(dict):
    """Encodings of parts seen before, up to a fixed number, as 32-bit numbers."""

    def __init__(self, transducer: Transducer, kept: int = KEPT_PARTS) -> None:
        self.transducer, self.kept = transducer, kept

    def __missing__(self, part: str) -> bytes:
        tokens = array("i", self.transducer.encode(part.encode())).tobytes()
        if len(self) < self.kept and len(part) < 40:
            self[part] = tokens
        return tokens


@lru_cache(maxsize=1)
def newer_characters() -> frozenset[str]:
    """Letters and digits of the ``regex`` module that tokenizer libraries don't know yet."""
    every = "".join(map(chr, (*range(0xD800), *range(0xE000, 0x110000))))
    newer = set()
    for kind, known in ((r"\p{L}", "a"), (r"\p{N}", "1")):
        chars = known + "".join(regex.findall(kind, every))
        # Runs of known and of unknown ones take turns.
        runs = ByteLevel(add_prefix_space=False).pre_tokenize_str(chars)
        newer.update(*(chars[begin:end] for _, (begin, end) in runs[1::2]))
    return frozenset(newer)


def part_finder(pattern: str) -> Callable[[str], list[str]]:
    """A function that gives all matches of ``pattern`` in a text.

    The newest letters and digits count as signs, as in tokenizer libraries.
    """
    find, newer = regex.compile(pattern).findall, newer_characters()
    signs = dict.fromkeys(map(ord, newer), "!")

    def parts(text: str) -> list[str]:
        if text.isascii() or newer.isdisjoint(text):
            return find(text)
        ends = accumulate(map(len, find(text.translate(signs))), initial=0)
        return [text[begin:end] for begin, end in pairwise(ends)]

    return parts


def parse_ranks(data: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, data.splitlines())}


def decoded(tokens: Iterable[bytes]) -> Iterator[str]:
    """Text of a stream of tokens, as soon as its characters are complete; broken bytes become U+FFFD."""
    decoder = codecs.getincrementaldecoder("utf-8")("replace")
    for token in tokens:
        if text := decoder.decode(token):
            yield text
    if text := decoder.decode(b"", final=True):
        yield text


def encode_texts(docs: DataFrame, ranks_path: str, pattern: str = SPLIT_PATTERN, kept: int = KEPT_PARTS) -> DataFrame:
    """``docs`` with ``ids``, the tokens of the whole text, in place of ``text``; none for a null text.

    A Python worker remembers ``kept`` encoded parts: fewer take less memory and more time.
    """
    spark = docs.sparkSession
    ranks = spark.sparkContext.broadcast(read_file(spark, ranks_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = remembered(("parts", kept, ranks.value), lambda: Parts(Transducer(parse_ranks(ranks.value), kept), kept))
        find = part_finder(pattern)
        for batch in in_slices(batches):
            ids = [
                np.frombuffer(b"".join(map(parts.__getitem__, find(text.as_py() or ""))), np.int32)
                for text in batch.column("text")
            ]
            yield batch.drop_columns(["text"]).append_column("ids", list_column(ids))

    return docs.drop("ids").mapInArrow(run, docs.drop("ids", "text").schema.add("ids", ArrayType(IntegerType())))


def decode_tokens(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """``encoded`` with ``text``, decoded from its column ``ids``; a column of that name is replaced."""
    spark = encoded.sparkSession
    ranks = spark.sparkContext.broadcast(read_file(spark, ranks_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = {rank: token for token, rank in parse_ranks(ranks.value).items()}
        for batch in in_slices(batches):
            texts = []
            for row in batch.column("ids"):
                ids = row.values.to_numpy() if row.is_valid else np.zeros(0, np.int32)
                pieces = (
                    b"".join(map(tokens.__getitem__, ids[n : n + DECODED_AT_ONCE].tolist()))
                    for n in range(0, len(ids), DECODED_AT_ONCE)
                )
                texts.append("".join(decoded(pieces)))
            yield batch.append_column("text", pa.array(texts, pa.string()))

    return encoded.drop("text").mapInArrow(run, encoded.drop("text").schema.add("text", "string"))
