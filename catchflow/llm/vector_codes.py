"""Short codes for vectors: every part of a vector is replaced by the number of its nearest codebook entry.

Codebooks are fitted in rounds over all vectors.  Comparing each part with
every entry in every round is the costly step, so a few fixed points (pivots)
are chosen for each part position, and the distance of every part to them is
computed once and stored with the vectors.  In a round only the distances
between pivots and entries are new.  By the triangle inequality the difference
of the two is a lower bound of the distance from part to entry: entries are
tried in order of that bound, in whole numbers, until no bound is below the
best distance found.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catchflow.session import shared_folder

SCALE = 4096
# Whole-number components are held within this bound, so that squared distances fit in 64 bits.
LARGEST = 1 << 26
PIVOTS = 4
# Part of a stored distance that rounding may have changed.
ROUNDING = 1e-6


def far_apart(points: np.ndarray, count: int) -> np.ndarray:
    """Up to ``count`` of ``points``, each the farthest from those chosen before."""
    chosen, away = points[:1], np.full(len(points), np.inf)
    while len(chosen) < min(count, len(points)):
        away = np.minimum(away, ((points - chosen[-1]) ** 2).sum(1))
        chosen = np.concatenate([chosen, points[[away.argmax()]]])
    return chosen


def distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Distance of every point to each of ``others``."""
    return np.sqrt(np.stack([((points - x) ** 2).sum(1) for x in others], 1).astype(float))


def nearest_entries(points: np.ndarray, to_pivots: np.ndarray, entries: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest entry of every point, and its squared distance; ties go to the lower number."""
    between = distances(entries, pivots)
    gap = np.abs(to_pivots[:, None] - between) - ROUNDING * (to_pivots[:, None] + between)
    least = np.maximum(gap.max(2), 0) ** 2
    order = np.argsort(least, 1)
    code, best = np.zeros(len(points), np.int64), np.full(len(points), np.iinfo(np.int64).max)
    open_points = np.arange(len(points))
    for place in range(len(entries)):
        entry = order[open_points, place]
        reachable = least[open_points, entry] <= best[open_points]
        open_points, entry = open_points[reachable], entry[reachable]
        if not len(open_points):
            break
        found = ((points[open_points] - entries[entry]) ** 2).sum(1)
        known = best[open_points]
        better = (found < known) | ((found == known) & (entry < code[open_points]))
        code[open_points[better]], best[open_points[better]] = entry[better], found[better]
    return code, best


def _matrix(column: pa.Array, rows: int, kind: type) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(rows, -1)


def _assigned(batch: pa.RecordBatch, books: np.ndarray, pivots: list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each part position: the parts of a batch, their entries and the squared distances."""
    parts = _matrix(batch.column("parts"), len(batch), np.int64).reshape(len(batch), len(books), -1)
    to_pivots = _matrix(batch.column("to_pivots"), len(batch), float).reshape(len(batch), len(books), -1)
    for position, (book, own) in enumerate(zip(books, pivots)):
        yield parts[:, position], *nearest_entries(parts[:, position], to_pivots[:, position], book, own)


def _refined(rows: DataFrame, books: np.ndarray, pivots: list[np.ndarray]) -> np.ndarray:
    """The codebooks with every entry moved to the mean of its parts, rounded down."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((*books.shape[:2], books.shape[2] + 1), np.int64)
        for batch in batches:
            for total, (points, code, _) in zip(totals, _assigned(batch, books, pivots)):
                total += (np.arange(len(total))[:, None] == code) @ np.pad(points, ((0, 0), (0, 1)), constant_values=1)
        cells = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(totals.flat[cells])], ["cell", "total"])

    # As many rows as the codebooks have numbers, whatever the number of vectors.
    found = rows.mapInArrow(run, "cell long, total long").groupBy("cell").agg(F.sum("total")).collect()
    totals = np.zeros((*books.shape[:2], books.shape[2] + 1), np.int64)
    for cell, total in found:
        totals.flat[cell] = total
    sums, counts = totals[..., :-1], totals[..., -1:]
    return np.where(counts > 0, sums // np.maximum(counts, 1), books)


def compress(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks (part, entry, component) that they refer to.

    Takes ``vec_id``, ``embedding`` and ``label``.  Components become whole
    numbers, floor(4096 x), held within 2**26 either way.  The codebooks start
    as the vectors with the smallest ids.  Returns ``vec_id``, ``label``,
    ``code`` (one byte a part) and ``error`` (squared distances summed over the
    parts).  Vectors that are null or hold a null or non-finite component are
    left out.  Shorter vectors count as filled up with zeros to the longest,
    and that to a multiple of ``parts``.  Rows that repeat an id are vectors of
    their own; rows without id come last among the starting entries.  An empty
    table gives no codes and empty codebooks.
    """
    shared_folder(vectors.sparkSession)
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))

    def whole(x):
        return F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), F.floor(x.cast("double") * SCALE))).cast("int")

    rows = vectors.where(F.col("embedding").isNotNull() & finite).select(
        F.col("vec_id").cast("long").alias("vec_id"), "label", F.transform("embedding", whole).alias("vector"))
    longest = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    width = max(1, -(-longest // parts))
    first = rows.orderBy(F.asc_nulls_last("vec_id"), "vector").limit(entries).collect()
    start = np.array([r.vector + [0] * (parts * width - len(r.vector)) for r in first], np.int64)
    books = start.reshape(len(first), parts, width).swapaxes(0, 1)
    pivots = [far_apart(book, PIVOTS) for book in books]

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            filled = _matrix(batch.column("vector"), len(batch), np.int32)
            points = filled.reshape(len(batch), parts, width).astype(np.int64)
            away = np.concatenate([distances(points[:, i], own) for i, own in enumerate(pivots)], 1).astype(np.float32)
            columns = [pa.FixedSizeListArray.from_arrays(pa.array(x.ravel()), x.shape[1]).cast(pa.list_(pa.from_numpy_dtype(x.dtype)))
                       for x in (filled, away)]
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"), *columns],
                                             ["vec_id", "label", "parts", "to_pivots"])

    zeros = F.array_repeat(F.lit(0), F.lit(parts * width) - F.size("vector"))
    named = f"vec_id long, label {vectors.schema['label'].dataType.simpleString()}"
    stored = rows.withColumn("vector", F.concat("vector", zeros)).mapInArrow(
        measured, f"{named}, parts array<int>, to_pivots array<float>").checkpoint()
    for _ in range(rounds if first else 0):
        books = _refined(stored, books, pivots)

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(code, best) for _, code, best in _assigned(batch, books, pivots)]
            codes = np.stack([code for code, _ in found], 1).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("label"), pa.array([c.tobytes() for c in codes], pa.binary()),
                 pa.array(sum(best for _, best in found))], ["vec_id", "label", "code", "error"])

    return stored.mapInArrow(coded, f"{named}, code binary, error long"), books


def with_label_errors(codes: DataFrame) -> DataFrame:
    """``codes`` with ``label_error``: the error summed over all vectors of the same label, nulls together."""
    shared_folder(codes.sparkSession)
    codes = codes.checkpoint()
    totals = codes.groupBy(F.col("label").alias("own_label")).agg(F.sum("error").alias("label_error"))
    return codes.join(totals, F.col("label").eqNullSafe(F.col("own_label")), "left").drop("own_label")


def books_digest(books: np.ndarray) -> str:
    """SHA-256 of all components by part, entry and place, as decimal numbers between commas."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
