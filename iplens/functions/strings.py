"""String column helpers that follow the splitting rules of the log formats.

The logs were produced by tools that split text the way Java's
``String.split`` does: trailing empty strings are dropped, so ``"VN,"`` has
one part and ``","`` has none, while leading and inner empty strings are kept
and the empty string itself is one empty part.  Spark's ``split`` keeps the
trailing empties, so the helpers below trim the trailing delimiters first.
Everything stays a native Catalyst expression.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_keep_inner(col: Column | str, delimiter: str) -> Column:
    """Split ``col`` at every ``delimiter``, dropping trailing empty strings.

    ``""`` gives ``[""]``, a string of only delimiters gives ``[]`` and a null
    input gives null.  ``delimiter`` is a literal single character or string.
    """
    c = F.col(col) if isinstance(col, str) else col
    trimmed = F.rtrim(c, F.lit(delimiter)) if len(delimiter) == 1 else F.regexp_replace(
        c, "(" + re.escape(delimiter) + ")+$", ""
    )
    return (
        F.when(c.isNull(), F.lit(None))
        .when(c == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, re.escape(delimiter), -1))
    )


def part(parts: Column, index: int) -> Column:
    """1-based element of an array, null when the array is shorter."""
    return F.get(parts, index - 1)


def cut_cell(col: Column | str, width: int) -> Column:
    """Shorten a cell longer than ``width`` characters to its first
    ``width - 3`` characters followed by ``...``, as console previews do."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(F.length(c) > width, F.concat(F.substring(c, 1, width - 3), F.lit("..."))).otherwise(c)


# One CSV field after its comma: a double-quoted run (quotes inside doubled) or anything up to the next comma.
# Nothing is ever given back once read (``++``), so long fields take no stack.
_CSV_FIELD = r',("(?:[^"]++|"")*+"|[^,]*+)'


def csv_field(col: Column | str, index: int) -> Column:
    """The ``index``-th (1-based) field of a CSV line with double-quote quoting.

    Quotes around a field are removed and doubled quotes inside it undone.
    An empty field is the empty string; a missing field is null.
    """
    c = F.col(col) if isinstance(col, str) else col
    # With a comma before the first field too, every field is a match of at least one character.
    raw = F.get(F.regexp_extract_all(F.concat(F.lit(","), c), F.lit(_CSV_FIELD), 1), index - 1)
    quoted = raw.startswith('"') & raw.endswith('"') & (F.length(raw) >= 2)
    inner = F.regexp_replace(F.substring(raw, 2, F.length(raw) - 2), '""', '"')
    return F.when(quoted, inner).otherwise(raw)
