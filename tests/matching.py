"""Order-free comparison of result rows with a floating-point tolerance."""

from __future__ import annotations

import math

REL_TOL = 1e-9
ABS_TOL = 1e-6


def _plain(value):
    if isinstance(value, (list, tuple)):
        return tuple(_plain(v) for v in value)
    if hasattr(value, "item") and not isinstance(value, (str, bytes)):
        value = value.item()
    if isinstance(value, float) and math.isnan(value):
        return None
    return value


def _sort_key(row):
    key = []
    for value in row:
        if value is None:
            key.append((1, ""))
        elif isinstance(value, float):
            # Six significant digits: equal up to the tolerance, yet distinct
            # for small values that a fixed number of decimals would merge.
            key.append((0, f"{value:.6e}"))
        else:
            key.append((0, str(value)))
    return key


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=REL_TOL, abs_tol=ABS_TOL)
    return a == b


def differences(left: list[tuple], right: list[tuple], limit: int = 5) -> list[str]:
    """Describe how two row multisets differ; empty when they agree."""
    a = sorted((tuple(_plain(v) for v in row) for row in left), key=_sort_key)
    b = sorted((tuple(_plain(v) for v in row) for row in right), key=_sort_key)
    problems = []
    if len(a) != len(b):
        problems.append(f"row counts differ: {len(a)} != {len(b)}")
        sa, sb = set(a), set(b)
        problems += [f"only left: {r}" for r in list(sa - sb)[:limit]]
        problems += [f"only right: {r}" for r in list(sb - sa)[:limit]]
        return problems
    for ra, rb in zip(a, b):
        if len(ra) != len(rb) or not all(_close(x, y) for x, y in zip(ra, rb)):
            problems.append(f"{ra} != {rb}")
            if len(problems) >= limit:
                break
    return problems
