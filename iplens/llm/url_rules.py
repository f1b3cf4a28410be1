"""Allowing and blocking URLs by rules that are fetched by their rarest token.

A rule is compiled to one regular expression over host and path.  Running all of
them on each URL would cost as much as there are rules, so each rule is filed under
the one of its literal tokens that the fewest URLs hold.  A URL's tokens fetch its
candidate rules, and only those run.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TOKEN = "[a-z0-9]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """What happens to URLs that fit ``site``, a host with a path, or ``pattern``.

    A site such as ``example.org/en/`` fits the host and its subdomains where the
    path begins with the rule's.  A pattern is an expression searched in host and path; its
    ``tokens`` are words that every URL it fits holds whole.
    """

    verdict: str
    site: str = ""
    pattern: str = ""
    tokens: tuple[str, ...] = ()

    def expression(self) -> str:
        host, slash, path = self.site.partition("/")
        return self.pattern or rf"\A(?:[^/]*\.)?{re.escape(host)}{re.escape(slash + path)}"

    def literals(self) -> set[str]:
        """Tokens that every fitting URL holds whole; the last may go on if the rule ends inside it."""
        if self.pattern:
            return set(self.tokens)
        return {m[0] for m in re.finditer(TOKEN, self.site.lower()) if m.end() < len(self.site)}


# Usual names of advertising and tracking hosts and of pages without text of their own.
DEFAULT_PATTERNS = tuple(
    Rule("block", pattern=rf"(?:\A|[./-]){word}(?:[./-]|\Z)", tokens=(word,))
    for word in ("ads", "adserver", "banner", "casino", "click", "doubleclick", "login", "porn", "tracker", "xxx")
)


def host_of(url: Column) -> Column:
    """What follows the first ``://``, up to a slash, question mark, hash or the end; A-Z in lower case."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host, up to a question mark, hash or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _search_tokens(address: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(F.translate(address, UPPER, LOWER), F.lit(TOKEN), 0))


def file_by_rarest_token(rules: Sequence[Rule], addresses: DataFrame) -> dict[str | None, list[Rule]]:
    """The rules under the literal token that the fewest ``address`` rows hold; under None if they have none."""
    wanted = sorted(set().union(*(rule.literals() for rule in rules)))
    counts = (
        addresses.select(F.explode(F.array_intersect(_search_tokens(F.col("address")), F.array(*map(F.lit, wanted)))).alias("token"))
        .groupBy("token").count().collect()
        if wanted else []
    )
    seen = {token: count for token, count in counts}
    index = defaultdict(list)
    for rule in rules:
        index[min(rule.literals(), key=lambda t: (seen.get(t, 0), t), default=None)].append(rule)
    return dict(index)


def judge_urls(
    pages: DataFrame, site_rules: Sequence[Rule], patterns: Sequence[Rule] = DEFAULT_PATTERNS, otherwise: str = "allow"
) -> DataFrame:
    """Judge the ``url`` of every row of ``pages`` and return ``page_id``, ``host``, ``path``, ``rule`` and ``verdict``.

    Of the site rules that fit, the longest wins and is named in ``rule``; of equally long ones
    the one with the longer host.  Where none fits, ``rule`` is null and a fitting pattern
    decides, or else ``otherwise``.  A null url or one without ``://`` has an empty host and path.
    """
    addresses = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    index = file_by_rarest_token([*site_rules, *patterns], addresses.select(F.concat("host", "path").alias("address")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = re.compile(TOKEN).findall
        filed = {token: [(re.compile(rule.expression()), rule) for rule in rules] for token, rules in index.items()}
        general = filed.pop(None, [])
        for batch in batches:
            named, verdicts = [], []
            for host, path in zip(batch.column("host").to_pylist(), batch.column("path").to_pylist(), strict=True):
                address = host + path
                tokens = filed.keys() & find(address.translate(_TO_LOWER))
                fitting = [rule for test, rule in (*general, *(c for t in tokens for c in filed[t])) if test.search(address)]
                sites = [rule for rule in fitting if rule.site]
                best = max(sites, key=lambda r: (len(r.site), r.site.index("/"), r.verdict), default=None)
                named.append(best.site if best else None)
                verdicts.append(best.verdict if best else min((r.verdict for r in fitting), default=otherwise))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(named, pa.string()), pa.array(verdicts, pa.string())],
                [*batch.schema.names, "rule", "verdict"],
            )

    page_id = pages.schema["page_id"].dataType.simpleString()
    return addresses.mapInArrow(run, f"page_id {page_id}, host string, path string, rule string, verdict string")


_TO_LOWER = str.maketrans(UPPER, LOWER)
