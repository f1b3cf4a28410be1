"""Location strings of the ad log: ``city,region,country`` and its variants.

The string is split at ``,`` with trailing empty parts dropped.  The city is
part 1; the region is part 2 when there are more than two parts and part 1
otherwise (``Hanoi,VN`` names the city and region alike).  Nothing is trimmed
and case and Unicode form are kept, so ``" Thua Thien"`` keeps its space.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from iplens.functions.strings import part, split_keep_inner


def location_parts(location: Column | str) -> Column:
    return split_keep_inner(location, ",")


def city_of(parts: Column) -> Column:
    return part(parts, 1)


def region_of(parts: Column) -> Column:
    return F.when(F.size(parts) > 2, part(parts, 2)).otherwise(part(parts, 1))
