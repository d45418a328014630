"""Vector codes against a plain search of all codebook entries in Python's whole numbers."""

from __future__ import annotations

import math
import random

import pytest

from catchflow.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string, error double, parts string"


def _plain(rows: dict[int, list[int]], parts: int, entries: int, rounds: int):
    """Codes, errors and codebooks by trying every entry for every part."""
    width = len(next(iter(rows.values()))) // parts
    cut = {i: [v[p * width:(p + 1) * width] for p in range(parts)] for i, v in rows.items()}
    books = [[cut[i][p] for i in sorted(rows)[:entries]] for p in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, e)), n) for n, e in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            groups: dict[int, list] = {}
            for v in cut.values():
                groups.setdefault(nearest(v[p], book)[1], []).append(v[p])
            for n, own in groups.items():
                book[n] = [sum(x) // len(own) for x in zip(*own)]
    found = {i: [nearest(v[p], books[p]) for p in range(parts)] for i, v in cut.items()}
    return {i: (bytes(n for _, n in f), sum(d for d, _ in f)) for i, f in found.items()}, books


@pytest.fixture(scope="module")
def vectors(spark):
    draw = random.Random(5)
    rows = [(i, [draw.choice((-0.5, -0.1, 0.0, 0.25, draw.gauss(0, 1))) for _ in range(12)], draw.choice((None, 1, 2))) for i in range(400)]
    rows += [(500 + i, rows[7][1], 3) for i in range(60)]
    odd = [(1000, None, 1), (1001, [1.0, None] * 6, 1), (1002, [math.nan] * 12, None), (1003, [math.inf] * 12, 2)]
    return spark.createDataFrame([(*r, "x", 0.5, "y") for r in rows + odd], SCHEMA).cache()


def test_codes_equal_a_plain_search(vectors):
    whole = {r.vec_id: [math.floor(4096 * x) for x in r.embedding] for r in vectors.where("vec_id < 1000").collect()}
    want, want_books = _plain(whole, 4, 16, 3)
    codes, books = vector_codes.compress(vectors, parts=4, rounds=3)
    assert {r.vec_id: (bytes(r.code), r.error) for r in codes.collect()} == want
    assert books.tolist() == want_books
    sums: dict = {}
    got = vector_codes.with_label_errors(codes).collect()
    for r in got:
        sums[r.label] = sums.get(r.label, 0) + want[r.vec_id][1]
    assert len(got) == len(want) and all(r.label_error == sums[r.label] for r in got)
    assert None in sums


def test_few_uneven_and_no_vectors(spark, vectors):
    rows = [(1, [1.0, 2.0, 3.0], None), (1, [1.0, 2.0, 3.0], None), (None, [9e30], 1), (2, [], 1)]
    codes, books = vector_codes.compress(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int"), parts=2)
    got = sorted((r.vec_id or 0, bytes(r.code), r.error) for r in codes.collect())
    assert books.shape == (2, 4, 2)
    assert got == [(0, b"\x03\x02", 0), (1, b"\x00\x00", 0), (1, b"\x00\x00", 0), (2, b"\x02\x02", 0)]
    codes, books = vector_codes.compress(vectors.limit(0))
    assert codes.count() == 0 and books.size == 0 and len(vector_codes.books_digest(books)) == 64
    assert vector_codes.with_label_errors(codes).count() == 0
