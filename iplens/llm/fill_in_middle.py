"""Fill-in-the-middle examples: texts cut in three, with the middle moved to the end.

A text is a row of units, code points unless another pattern is given.  One full match of
the repeated unit keeps where every repetition ends, which gives the number of units and the
place of both cuts at once.  What happens to a text follows from its id and a seed alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from iplens.llm.workers import in_slices, let_go

MADE = [
    StructField("n", LongType()), StructField("form", StringType()), StructField("prefix_units", LongType()),
    StructField("middle_units", LongType()), StructField("output", StringType()),
]


@dataclass(frozen=True)
class MiddleLast:
    """How texts are rearranged.

    ``percent`` of them are, and of these ``suffix_first`` percent begin with their suffix.
    The markers of prefix, suffix and middle must differ, and no marker may hold another's
    first character past its start, so that joining parts never makes one by chance.
    """

    markers: tuple[str, str, str] = ("<P>", "<S>", "<M>")
    percent: int = 90
    suffix_first: int = 20
    seed: int = 1
    unit: str = r"(?s:.)"

    def __post_init__(self) -> None:
        firsts = {marker[:1] for marker in self.markers}
        apart = all(a == b or not a.startswith(b) for a in self.markers for b in self.markers)
        if len(set(self.markers)) < 3 or not apart or any(firsts & set(marker[1:]) for marker in self.markers):
            raise ValueError("markers could be mistaken for one another")

    def rearranged(self, doc_id: object, text: str) -> tuple[int | None, str, int | None, int | None, str]:
        """Units, form (``plain``, ``psm`` or ``spm``), units of prefix and middle, and the text that results."""
        match = regex.fullmatch(f"({self.unit})*", text)
        ends = match.ends(1) if match else []
        n = len(ends) if match else None
        draw = sha256(f"{self.seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
        one, other, form, order = (int(draw[k : k + 8], 16) for k in range(0, 32, 8))
        if not n or form % 100 >= self.percent or any(marker in text for marker in self.markers):
            return n, "plain", None, None, text
        first, second = sorted((one % (n + 1), other % (n + 1)))
        begin, end = (ends[cut - 1] if cut else 0 for cut in (first, second))
        to_prefix, to_suffix, to_middle = self.markers
        prefix, middle, suffix = to_prefix + text[:begin], to_middle + text[begin:end], to_suffix + text[end:]
        if order % 100 < self.suffix_first:
            return n, "spm", first, second - first, suffix + prefix + middle
        return n, "psm", first, second - first, prefix + suffix + middle


def fill_in_middle(docs: DataFrame, rule: MiddleLast = MiddleLast()) -> DataFrame:
    """``docs`` with each ``text`` rearranged by its ``doc_id``: ``n, form, prefix_units, middle_units, output``.

    Empty and null texts, texts that hold a marker and those that are no row of units stay as they are:
    form ``plain``, without prefix and middle (``n`` is null for the last kind).  A null id counts as an empty
    one, and rows that share an id are cut by the same numbers.  Columns with the new names are replaced.
    A task needs some 60 bytes for each unit of its longest text.
    """
    kept = docs.drop(*[field.name for field in MADE])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        let_go()
        for batch in in_slices(batches):
            rows = [rule.rearranged(i.as_py(), t.as_py() or "") for i, t in zip(batch.column("doc_id"), batch.column("text"))]
            for field, values in zip(MADE, zip(*rows)):
                batch = batch.append_column(field.name, pa.array(values, pa.int64() if field.dataType == LongType() else pa.string()))
            yield batch

    return kept.mapInArrow(run, StructType([*kept.schema, *MADE]))


def original_text(output: str | Column = "output", form: str | Column = "form", rule: MiddleLast = MiddleLast()) -> Column:
    """The text as it was, from the rearranged one and its form."""
    output, form = (F.col(c) if isinstance(c, str) else c for c in (output, form))
    # The markers cut the output into nothing and three parts.
    parts = F.split(output, "|".join(rf"\Q{marker}\E" for marker in rule.markers), -1)
    in_order = lambda *places: F.concat(*[F.get(parts, F.lit(place)) for place in places])
    return F.when(form == "psm", in_order(1, 3, 2)).when(form == "spm", in_order(2, 3, 1)).otherwise(output)
