"""Row-multiset comparison of a Spark result with reference rows (used by tests and checks)."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    if isinstance(v, dict):
        v = tuple(v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def row_multiset(rows, digits: int = 9) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def diff(got_rows, want_rows, digits: int = 9, show: int = 5) -> str | None:
    """None when the multisets agree, else a short description of the difference."""
    g, w = row_multiset(got_rows, digits), row_multiset(want_rows, digits)
    if g == w:
        return None
    extra = list((g - w).elements())[:show]
    missing = list((w - g).elements())[:show]
    return f"got {sum(g.values())} rows, want {sum(w.values())}; extra {extra}; missing {missing}"
