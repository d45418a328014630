"""Connected components against a search over the same links."""

from __future__ import annotations

import random

from catchflow.llm.components import connected_components


def test_components_equal_a_search(spark):
    draw = random.Random(8)
    # Chains, stars around their smallest and largest node, and random links, with repeated and odd ones.
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 900)] + [(5000, i) for i in range(1000, 1800)]
    links += [(draw.randrange(2000, 2600), draw.randrange(2000, 2600)) for _ in range(250)]
    odd = [links[0], links[0][::-1], (7000, 7000), (None, 3), (3, None), (-5, -9)]
    near: dict[int, set[int]] = {}
    for a, b in links + [(-5, -9)]:
        if a != b:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    want: dict[int, int] = {}
    for start in sorted(near):
        waiting = [] if start in want else [start]
        while waiting:
            if (node := waiting.pop()) not in want:
                want[node] = start
                waiting += near[node]
    rows = connected_components(spark.createDataFrame(links + odd, "a long, b long")).collect()
    assert len(rows) == len(want) and {r.node: r.component for r in rows} == want
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
