"""Row comparison helpers: multisets of rows with a tolerance on floating-point values."""

from __future__ import annotations

import math


def _sort_key(row):
    key = []
    for v in row:
        if v is None:
            key.append((0, ""))
        elif isinstance(v, float):
            key.append((1, "" if math.isnan(v) else f"{v:.6e}"))
        elif isinstance(v, (list, tuple)):
            key.append((1, repr(list(v))))
        else:
            key.append((1, repr(v)))
    return key


def values_match(a, b, rel: float = 1e-9, abs_tol: float = 1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(values_match(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def rows_match(left, right, ordered: bool = False, rel: float = 1e-9) -> tuple[bool, str]:
    """Compare two lists of row tuples as multisets (or as sequences when ordered)."""
    left, right = [tuple(r) for r in left], [tuple(r) for r in right]
    if len(left) != len(right):
        return False, f"row counts differ: {len(left)} vs {len(right)}"
    if not ordered:
        left, right = sorted(left, key=_sort_key), sorted(right, key=_sort_key)
    for i, (a, b) in enumerate(zip(left, right)):
        if len(a) != len(b) or not all(values_match(x, y, rel) for x, y in zip(a, b)):
            return False, f"row {i} differs: {a} vs {b}"
    return True, ""
