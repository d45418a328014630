"""Languages of a document as a mixture, by expectation-maximisation over letter trigrams.

Every language is a distribution of hashed trigrams, counted over all texts
that are known to be in it.  A document is then taken as a mixture: the
proportions under which its trigrams are most likely are found by
expectation-maximisation, and a language stays in the document's set only if
it raises the likelihood by more than a penalty for one more parameter.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catchflow.llm.quality import fold

CELLS = 1 << 13
ROUNDS = 10
UNKNOWN = "und"


@cache
def _letters() -> np.ndarray:
    """For each code point whether it is a letter."""
    return np.fromiter((unicodedata.category(chr(c))[0] == "L" for c in range(0x110000)), bool, 0x110000)


def trigrams(text: str | None) -> np.ndarray:
    """Counts of hashed trigrams of lower-case letters, with a blank for anything else between words."""
    points = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), np.uint32)
    points = np.where(_letters()[points], points, 0)
    points = np.concatenate([[0], points, [0]]).astype(np.uint32)
    points = points[np.concatenate([[True], (points[1:] | points[:-1]) != 0])]
    if len(points) < 3:
        return np.zeros(CELLS, np.int64)
    mixed = (points[:-2] * np.uint32(0x9E3779B1) + points[1:-1]) * np.uint32(0x85EBCA6B) + points[2:]
    return np.bincount((mixed * np.uint32(0xC2B2AE35)) >> np.uint32(19), minlength=CELLS)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        for text, lang in zip(batch.column(0), batch.column(1).to_pylist()):
            totals[lang] = totals.get(lang, 0) + trigrams(text.as_py())
    for lang, total in totals.items():
        cells = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(cells), pa.string()), pa.array(cells), pa.array(total[cells])],
                                         ["lang", "cell", "count"])


def proportions(counts: np.ndarray, likelihoods: np.ndarray) -> tuple[np.ndarray, float]:
    """The most likely mixture of the rows of ``likelihoods``, and its log-likelihood."""
    share = np.full(len(likelihoods), 1 / len(likelihoods))
    for _ in range(ROUNDS if len(share) > 1 else 0):
        joint = share[:, None] * likelihoods
        share = (joint / joint.sum(0)) @ counts
        share /= share.sum()
    return share, float(counts @ np.log(share @ likelihoods))


def mixture(counts: np.ndarray, likelihoods: np.ndarray) -> dict[int, float]:
    """Share of each language in the set with the best penalised likelihood."""
    cells = np.flatnonzero(counts)
    counts, likelihoods = counts[cells].astype(float), likelihoods[:, cells]
    share, _ = proportions(counts, likelihoods)
    order = np.argsort(-share, kind="stable")
    penalty = np.log(counts.sum() + 1) / 2
    chosen, best = order[:1], proportions(counts, likelihoods[order[:1]])
    for size in range(2, len(order) + 1):
        found = proportions(counts, likelihoods[order[:size]])
        if found[1] - best[1] <= penalty:
            break
        chosen, best = order[:size], found
    return dict(zip(chosen.tolist(), best[0].tolist()))


def learned_languages(documents: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages in order of name and their trigram distributions, from rows with text and lang."""
    rows = documents.where("text is not null and lang is not null").select(
        F.col("text").cast("string"), F.col("lang").cast("string"))
    counts = rows.mapInArrow(_counted, "lang string, cell long, count long").groupBy("lang", "cell").agg(F.sum("count"))
    found = counts.collect()
    names = sorted({r[0] for r in found})
    table = np.full((len(names), CELLS), 0.5)
    place = {name: i for i, name in enumerate(names)}
    for lang, cell, count in found:
        table[place[lang], cell] += count
    return names, table / table.sum(1, keepdims=True)


def detect_languages(documents: DataFrame) -> DataFrame:
    """The main language of every document, learned from ``lang`` of the other folds.

    Fold 2 of the documents (by the CRC-32 of their id) teaches nothing.
    Returns ``doc_id``, ``held_out``, ``lang_pred`` (the language with the
    largest share), ``score`` (that share) and ``languages`` (every language
    of the document with its share).  A null text, one without letters, and
    any text if no language could be learned give ``und`` with score 0.
    """
    names, table = learned_languages(documents.where(fold(F.col("doc_id")) != 2))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shares = []
            for text in batch.column(1):
                counts = trigrams(text.as_py())
                found = mixture(counts, table) if names and counts.any() else {}
                shares.append({names[i]: s for i, s in sorted(found.items(), key=lambda x: -x[1])})
            first = [next(iter(s.items()), (UNKNOWN, 0.0)) for s in shares]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([f[0] for f in first], pa.string()), pa.array([min(1.0, f[1]) for f in first], pa.float64()),
                 pa.array([list(s.items()) for s in shares], pa.map_(pa.string(), pa.float64()))],
                ["doc_id", "lang_pred", "score", "languages"])

    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    found = rows.mapInArrow(run, "doc_id long, lang_pred string, score double, languages map<string,double>")
    return found.select("doc_id", (fold(F.col("doc_id")) == 2).alias("held_out"), "lang_pred", "score", "languages")
