"""Text quality from document statistics: random Fourier features, ridge regression, isotonic calibration.

Each text is reduced to a dozen statistics of its words and characters.
Cosines of random projections of them approximate a Gaussian kernel, so a
linear fit separates what is not linear in the statistics.  Every partition
adds up its share of the normal equations and Spark sums the shares, so the
fit reads all labelled rows and the driver solves a system of fixed size.
Scores become probabilities by isotonic regression on labelled rows that the
fit has not seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catchflow.session import shared_folder

ACCEPTED = 0.7
FEATURES = 128
RIDGE = 1e-3
SEED = 7
# Raw scores are counted in this many steps for calibration.
STEPS = 1000
CAPITALS = bytes(range(65, 91))
DIGITS = b"0123456789"
SIGNS = b"!\"#$%&'()*+-/:;<=>?@[\\]^_`{|}~"
STATISTICS = 12


def statistics(text: str | None) -> list[float]:
    """Shares and logarithms that describe a whole text, all 0 for an empty one."""
    data = (text or "").encode("utf-8", "replace")
    words = data.split()
    if not words:
        return [0.0] * STATISTICS
    count, size = len(words), len(data)

    def share(characters: bytes) -> float:
        return 1 - len(data.translate(None, characters)) / size

    different = len(set(words))
    repeated = sum(map(bytes.__eq__, words, words[1:])) / count
    lines = data.split(b"\n")
    return [np.log1p(count), np.log1p(size / count), share(CAPITALS), share(DIGITS), share(SIGNS), share(b".,"),
            different / count, np.log1p(count / different), repeated, len(set(lines)) / len(lines),
            np.log1p(count / len(lines)), share(b"|!#$%&*")]


def with_statistics(documents: DataFrame) -> DataFrame:
    """(doc_id, statistics) of every row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([statistics(t.as_py()) for t in batch.column(1)], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), found], ["doc_id", "statistics"])

    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(run, "doc_id long, statistics array<double>")


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, STATISTICS)


@dataclass(frozen=True)
class QualityModel:
    """Everything that scoring needs; a few kilobytes whatever the number of labels."""

    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray | None = None
    raw: np.ndarray | None = None
    calibrated: np.ndarray | None = None

    def expanded(self, rows: np.ndarray) -> np.ndarray:
        """Cosine features of standardised statistics, the statistics themselves and a constant."""
        random = np.random.default_rng(SEED)
        directions = random.normal(0, 1 / np.sqrt(STATISTICS), (STATISTICS, FEATURES))
        phases = random.uniform(0, 2 * np.pi, FEATURES)
        plain = np.clip((rows - self.mean) / self.spread, -8, 8)
        return np.hstack([np.sqrt(2 / FEATURES) * np.cos(plain @ directions + phases), plain, np.ones((len(rows), 1))])

    def score(self, rows: np.ndarray) -> np.ndarray:
        raw = np.clip(self.expanded(rows) @ self.weights, 0, 1)
        return raw if self.raw is None else np.interp(raw, self.raw, self.calibrated)


def isotonic(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The non-decreasing sequence closest to ``values`` by weighted squares."""
    blocks: list[list[float]] = []
    for value, weight in zip(values, weights):
        blocks.append([value, weight, 1])
        while len(blocks) > 1 and blocks[-2][0] >= blocks[-1][0]:
            value, weight, count = blocks.pop()
            last = blocks[-1]
            blocks[-1] = [(last[0] * last[1] + value * weight) / (last[1] + weight), last[1] + weight, last[2] + count]
    return np.repeat([b[0] for b in blocks], [b[2] for b in blocks])


def fit(labelled: DataFrame, calibrate: Column) -> QualityModel:
    """Fit on (statistics, label) rows; those where ``calibrate`` holds only set the calibration.

    Without any label the model scores every text 1, so that nothing is rejected for want of evidence.
    """
    labelled = labelled.where("label is not null")
    fitted, held = labelled.where(~calibrate), labelled.where(calibrate)
    moments = fitted.agg(*[f(F.col("statistics")[i]) for f in (F.avg, F.stddev_pop) for i in range(STATISTICS)]).first()
    size = FEATURES + STATISTICS + 1
    if moments[0] is None:
        return QualityModel(np.zeros(STATISTICS), np.ones(STATISTICS), np.eye(size)[-1])
    spread = np.array(moments[STATISTICS:])
    model = QualityModel(np.array(moments[:STATISTICS]), np.where(spread > 0, spread, 1))

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size + 1))
        for batch in batches:
            rows = model.expanded(_matrix(batch.column(0)))
            total += rows.T @ np.hstack([rows, batch.column(1).to_numpy()[:, None]])
        if total.any():
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["cell", "value"])

    sums = fitted.select("statistics", F.col("label").cast("double")).mapInArrow(products, "cell long, value double")
    cells = np.array(sums.groupBy("cell").agg(F.sum("value")).orderBy("cell").collect())
    system = cells[:, 1].reshape(size, size + 1)
    ridge = RIDGE * system[-1, -2] * np.eye(size)
    model = QualityModel(model.mean, model.spread, np.linalg.solve(system[:, :-1] + ridge, system[:, -1]))

    steps = (scored(held, model, "label").groupBy(F.round(F.col("score") * STEPS).alias("step"))
             .agg(F.avg("label"), F.count("*")).orderBy("step").collect())
    if not steps:
        return model
    step, value, weight = np.array(steps, float).T
    return QualityModel(model.mean, model.spread, model.weights, step / STEPS, isotonic(value, weight))


def scored(rows: DataFrame, model: QualityModel, key: str) -> DataFrame:
    """(key, score) for rows with ``statistics``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                scores = pa.array(model.score(_matrix(batch.column(1))))
                yield pa.RecordBatch.from_arrays([batch.column(0), scores], [key, "score"])

    return rows.select(F.col(key).cast("long"), "statistics").mapInArrow(run, f"{key} long, score double")


def fold(key: Column) -> Column:
    """0 to 3, from the CRC-32 of the key as text."""
    return F.coalesce(F.crc32(key.cast("string")) % 4, F.lit(0)).cast("int")


def quality_scores(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Probability that each document is of good quality.

    Learns from ``labels`` (doc_id, quality 0 or 1) of folds 0, 1 and 3 of
    :func:`fold`; fold 2 stays unseen.  Returns ``doc_id``, ``held_out``,
    ``score`` and ``predicted`` (1 from 0.7 on).  A null or empty text is
    scored like any other; documents with a null id get a row but teach
    nothing.  If an id has several labels, each counts.
    """
    shared_folder(documents.sparkSession)
    read = with_statistics(documents).checkpoint()
    scores = scored(read, _learned(read, labels), "doc_id")
    return scores.select("doc_id", (fold(F.col("doc_id")) == 2).alias("held_out"), "score",
                         (F.col("score") >= ACCEPTED).cast("int").alias("predicted"))


def _learned(read: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit on the labelled rows of ``read`` (doc_id, statistics) outside fold 2."""
    known = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("quality").alias("label"))
    labelled = read.join(known, "doc_id").where(fold(F.col("doc_id")) != 2)
    return fit(labelled, fold(F.col("doc_id")) == 3)


def of_good_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows whose text the classifier accepts, with all their columns.

    The model is that of :func:`quality_scores`.  Each row is judged by its own
    text, also where ids are null or repeated, in one pass without a shuffle.
    """
    shared_folder(documents.sparkSession)
    taught = documents.select("doc_id", "text").join(labels.select("doc_id"), "doc_id", "left_semi")
    model = _learned(with_statistics(taught).checkpoint(), labels)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(np.array([statistics(t.as_py()) for t in texts]).reshape(-1, STATISTICS)))

    return documents.where(score(F.col("text").cast("string")) >= ACCEPTED)
