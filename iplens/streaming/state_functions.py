"""The per-IP state function of the location change feed, run by ``applyInPandasWithState``.

It depends only on pandas, and the module is registered to be pickled by
value, so executors run them without this package installed.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql.streaming.state import GroupState


def _table_rows(noisy: bool, cities: list, regions: list, conflict: str) -> dict:
    """Region -> city of the keys an IP contributes to the location table."""
    if noisy:
        return {}
    seen: dict[str, list] = {}
    for city, region in zip(cities, regions):
        if region is None or region == "":
            continue
        seen.setdefault(region, []).append(city)
    if conflict == "any_repeat":
        return {r: cs[0] for r, cs in seen.items() if len(cs) == 1}
    return {r: cs[0] for r, cs in seen.items() if len(set(cs)) == 1}


def location_changes(cap: int, conflict: str):
    """State function keeping an IP's distinct rows (at most ``cap``) and emitting its key changes."""

    def step(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        ip = key[0]
        if state.exists:
            noisy, ids, cities, regions = state.get
            ids, cities, regions = list(ids or []), list(cities or []), list(regions or [])
        else:
            noisy, ids, cities, regions = False, [], [], []
        before = _table_rows(noisy, cities, regions, conflict)
        for pdf in batches:
            if noisy:
                continue
            for rid, city, region in zip(pdf["row_id"], pdf["city_name"], pdf["region_name"]):
                if rid in ids:
                    continue
                ids.append(rid)
                cities.append(None if pd.isna(city) else city)
                regions.append(None if pd.isna(region) else region)
                if len(ids) > cap:
                    noisy, ids, cities, regions = True, [], [], []
                    break
        state.update((noisy, ids, cities, regions))
        after = _table_rows(noisy, cities, regions, conflict)
        out = [
            (ip, r, before.get(r), after.get(r))
            for r in sorted(set(before) | set(after))
            if before.get(r) != after.get(r)
        ]
        yield pd.DataFrame(out, columns=["ip", "region_name", "old_city", "new_city"], dtype=object)

    return step


cloudpickle.register_pickle_by_value(sys.modules[__name__])
