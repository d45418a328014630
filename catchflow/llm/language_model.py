"""Scores of texts under an n-gram language model held in a log-frequency Bloom filter.

The filter stores no counts.  An n-gram seen often enough for level q is put in
q times, as (n-gram, 1) to (n-gram, q), where levels grow with the logarithm of
the count.  Asking for levels 1, 2 and so on until one is missing gives the
count back within a small factor, at a few bits an n-gram.

Executors set the bits of separate blocks.  The filter is broadcast in slices of
limited size, each with its own pass over the texts, so a model may outgrow a
worker's memory; the number of passes is its size divided by ``SLICE_BYTES``.
"""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain, groupby, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catchflow.llm.words import MIX, mixed, split_words, word_hashes
from catchflow.session import shared_folder

# A hash belongs to the block that its first 16 bits name.
BLOCKS = 1 << 16
BLOCK_SHIFT = np.uint64(48)
SLICE_BYTES = 128 << 20
PROBES = 5
BITS_PER_EVENT = 7.2
# Counts from BASE ** (q - 1) to below BASE ** q have level q.
BASE = 1.5
LEVELS = 110
# Counts of at most this many words, the most frequent ones, are broadcast.
FREQUENT = 1 << 17
# Bytes of text worked on at a time, but for longer texts.
PIECE = 3 << 19
# Different n-grams or words that a task holds before it hands them on.
HELD = 1 << 19
# N-grams are counted in 4,096 groups, by the first bits of their hash.
GROUP_SHIFT = np.uint64(52)
EDGE = b""

# The least count of each level from 1, and the middle of the counts of each level from 0.
LEAST_COUNT = np.ceil(BASE ** np.arange(LEVELS, dtype=float))
COUNT_OF_LEVEL = np.concatenate([[0], (LEAST_COUNT[:-1] + LEAST_COUNT[1:] - 1) / 2])


def tokens(text: str | None) -> list[bytes]:
    """The words of a text with A-Z in lower case, between two edges; the last edge counts as a token."""
    return [EDGE, *split_words(text)[1], EDGE]


class Piece:
    """The tokens of consecutive texts, with a number for each different word, so that it is looked up only once."""

    def __init__(self, texts: pa.Array):
        # Split at white space, a text between two blanks begins and ends with an edge, as in ``tokens``.
        spaced = pc.binary_join_element_wise(" ", texts.fill_null(""), " ", "")
        split = pc.ascii_split_whitespace(pc.ascii_lower(spaced))
        self.sizes = pc.list_value_length(split).to_numpy().astype(np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        encoded = split.flatten().cast(pa.binary()).dictionary_encode()
        self.numbers, self.words = encoded.indices.to_numpy(), encoded.dictionary.to_numpy(zero_copy_only=False).tolist()

    def at_tokens(self, values: np.ndarray) -> np.ndarray:
        """The value of its word for each token."""
        return values[self.numbers]

    def sums(self, values: np.ndarray) -> np.ndarray:
        """The sum of the tokens' values for each text, without the edge that opens it."""
        return np.add.reduceat(np.delete(values, self.starts), self.starts - np.arange(len(self.starts)))


def pieces(texts: pa.Array) -> Iterator[Piece]:
    """The tokens of consecutive texts, in groups of limited size."""
    size = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64))
    ends = [*(np.flatnonzero(np.diff(size // PIECE)) + 1), len(texts)] if len(texts) else []
    for start, end in zip([0, *ends], ends):
        yield Piece(texts.slice(start, end - start))


def ngram_keys(own: Piece, order: int) -> tuple[np.ndarray, np.ndarray]:
    """For each length up to ``order`` the hash of the n-gram that ends at each token, and which of them exist."""
    words = word_hashes(own.words)
    hashes = own.at_tokens(words)
    place = np.arange(len(hashes)) - np.repeat(own.starts, own.sizes)
    keys = [own.at_tokens(mixed(words * MIX))]
    for _ in range(1, order):
        keys.append(mixed(np.concatenate([keys[-1][:1], keys[-1][:-1]]) * MIX + hashes))
    return np.stack(keys), place >= np.arange(order)[:, None]


def packed(keys: np.ndarray) -> bytes:
    """Sorted whole numbers as their differences, equal bytes together, so that compression finds the empty ones."""
    return np.diff(keys, prepend=keys.dtype.type(0)).view(np.uint8).reshape(len(keys), -1).T.tobytes()


def unpacked(data: bytes) -> np.ndarray:
    return np.cumsum(np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(np.uint64).ravel(), dtype=np.uint64)


def added(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """The different keys of several lists in order, and the sum of each one's counts."""
    keys, counts = (np.concatenate(x) for x in zip(*parts))
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, int)
    return keys[starts], np.add.reduceat(counts, starts) if len(keys) else counts


def _ngrams(order: int):
    """Reads texts; gives the n-grams of many of them at a time, as (length, group, keys, counts)."""
    def rows(length: int, parts: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        keys, counts = added(parts)
        ends = np.flatnonzero(np.diff(keys >> GROUP_SHIFT)) + 1
        own = [x for x in zip(np.split(keys, ends), np.split(counts, ends)) if len(x[0])]
        return pa.RecordBatch.from_arrays(
            [pa.array([length] * len(own), pa.int32()), pa.array([int(k[0] >> GROUP_SHIFT) for k, _ in own], pa.int32()),
             pa.array([packed(k) for k, _ in own], pa.binary()), pa.array([c.tobytes() for _, c in own], pa.binary())],
            ["length", "group", "keys", "counts"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[list] = [[] for _ in range(order)]
        for texts in chain.from_iterable(pieces(batch.column(0)) for batch in batches):
            keys, real = ngram_keys(texts, order)
            # The first edge only opens a text.
            real[0, texts.starts] = False
            for length, own in enumerate(held, 1):
                own.append(np.unique(keys[length - 1][real[length - 1]], return_counts=True))
                if sum(len(k) for k, _ in own) > HELD:
                    yield rows(length, own)
                    own.clear()
        for length, own in enumerate(held, 1):
            if own:
                yield rows(length, own)
    return run


def _levels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reads n-grams in order of group and length; gives each group's different n-grams with their levels."""
    rows = chain.from_iterable(zip(*(batch.column(name).to_pylist() for name in ("length", "group", "keys", "counts"))) for batch in batches)
    for (length, group), own in groupby(rows, lambda row: row[:2]):
        keys, counts = added([(unpacked(k), np.frombuffer(c, np.int64)) for *_, k, c in own])
        levels = np.searchsorted(LEAST_COUNT, counts, "right").astype(np.uint8)
        yield pa.RecordBatch.from_pydict(
            {"length": pa.array([length], pa.int32()), "group": pa.array([group], pa.int32()), "keys": [packed(keys)],
             "levels": [levels.tobytes()], "kinds": [np.bincount(levels, minlength=LEVELS)]})


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reads texts; gives (word, count) for many of them at a time."""
    def rows() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(held), pa.binary()), pa.array(list(held.values()), pa.int64())], ["word", "count"])

    held: Counter[bytes] = Counter()
    for text in chain.from_iterable(batch.column(0) for batch in batches):
        held.update(tokens(text.as_py())[1:])
        if len(held) > HELD // 2:
            yield rows()
            held.clear()
    yield rows()


@dataclass
class LanguageModel:
    """Stored counts and what follows from all of them.

    ``words`` has every word with its exact count, ``ngrams`` the hashes and
    levels of all n-grams in packed groups.  ``tokens`` and ``kinds`` are the
    number of all and of different words, ``events`` the sum of all levels.
    ``spread`` holds for each length from 2 the power of a history's count that
    estimates how many different words follow it.
    """

    words: DataFrame
    ngrams: DataFrame
    order: int
    tokens: int
    kinds: int
    events: int
    spread: list[float]


def _power(counts: np.ndarray, times: np.ndarray, total: float) -> float:
    """The power, from 0 to 1, that makes the powers of all ``counts`` add up to ``total``."""
    low, high = 0.0, 1.0
    for _ in range(40):
        middle = (low + high) / 2
        low, high = (middle, high) if (times * counts ** middle).sum() < total else (low, middle)
    return low


def learn(texts: DataFrame, order: int = 2) -> LanguageModel:
    """Count all n-grams of up to ``order`` tokens in column ``text``; a null text counts as empty."""
    spark = texts.sparkSession
    folder = f"{shared_folder(spark)}/language-model-{uuid.uuid4().hex}"
    texts = texts.select(F.col("text").cast("string"))
    texts.mapInArrow(_words, "word binary, count long").groupBy("word").agg(F.sum("count").alias("count")).write.parquet(f"{folder}/words")
    ngrams = texts.mapInArrow(_ngrams(order), "length int, group int, keys binary, counts binary")
    ngrams.repartition("group").sortWithinPartitions("group", "length").mapInArrow(
        _levels, "length int, group int, keys binary, levels binary, kinds array<long>").write.parquet(f"{folder}/ngrams")
    words, ngrams = spark.read.parquet(f"{folder}/words"), spark.read.parquet(f"{folder}/ngrams")
    total = words.agg(F.sum("count"), F.count("*")).first()
    kinds = np.zeros((order, LEVELS))
    # One row for each length and level.
    for length, level, number in ngrams.select("length", F.posexplode("kinds").alias("level", "number")).groupBy(
            "length", "level").agg(F.sum("number")).collect():
        kinds[length - 1, level] = number
    spread = [_power(COUNT_OF_LEVEL, own, following.sum()) for own, following in zip(kinds, kinds[1:])]
    return LanguageModel(words, ngrams, order, total[0] or 0, total[1], int((kinds @ np.arange(LEVELS)).sum()), spread)


def _events(keys: np.ndarray, level: int | np.ndarray) -> np.ndarray:
    """A hash for a level of each key."""
    events = (keys + np.asarray(level, np.uint64)) * MIX
    return events ^ (events >> np.uint64(29))


def _bits(events: np.ndarray, probe: int, size: int) -> np.ndarray:
    """The bit that one probe for each event falls on, in a block of ``size`` bits."""
    return ((events * np.uint64(2 * probe + 0xBF58476D1CE4E5B9)) >> np.uint64(32)) * np.uint64(size) >> np.uint64(32)


def _filter_slice(ngrams: DataFrame, low: int, high: int, size: int) -> bytes:
    """Blocks ``low`` to ``high`` of the filter, each with ``size`` bits, packed in bytes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.zeros((high - low) * size // 8, np.uint8)
        for own, levels in chain.from_iterable(zip(*(c.to_pylist() for c in batch.columns)) for batch in batches):
            keys, level = unpacked(own), np.frombuffer(levels, np.uint8)
            inside = (keys >> BLOCK_SHIFT >= low) & (keys >> BLOCK_SHIFT < high)
            level = level[inside].astype(np.int64)
            keys = np.repeat(keys[inside], level)
            level = np.arange(1, len(keys) + 1) - np.repeat(np.cumsum(level) - level, level)
            start = ((keys >> BLOCK_SHIFT) - np.uint64(low)) * np.uint64(size)
            events = _events(keys, level)
            for probe in range(PROBES):
                at = start + _bits(events, probe, size)
                np.bitwise_or.at(bits, at >> np.uint64(3), np.uint8(1) << (at & np.uint64(7)).astype(np.uint8))
        bits = bits.reshape(high - low, -1)
        used = np.flatnonzero(bits.any(1))
        for some in np.array_split(used, len(used) // 1024 + 1):
            yield pa.RecordBatch.from_arrays([pa.array(some), pa.array([bits[i].tobytes() for i in some], pa.binary())], ["block", "bits"])

    whole = np.zeros((high - low, size // 8), np.uint8)
    rows = ngrams.select("keys", "levels")
    for block, bits in rows.mapInArrow(run, "block long, bits binary").collect():
        whole[block] |= np.frombuffer(bits, np.uint8)
    return whole.tobytes()


def levels_of(keys: np.ndarray, bits: np.ndarray, low: int, size: int) -> np.ndarray:
    """Level of each key of a slice: how many levels in a row have all their bits set."""
    start = ((keys >> BLOCK_SHIFT) - np.uint64(low)) * np.uint64(size)
    level, left = np.zeros(len(keys), np.uint8), np.arange(len(keys))
    for number in range(1, LEVELS):
        events, hit = _events(keys, number), np.uint8(1)
        for probe in range(PROBES):
            at = start + _bits(events, probe, size)
            hit = hit & (bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8))
        # Most keys have all bits of a level, so they are sorted out once a level and not after each bit.
        hit = np.flatnonzero(hit)
        keys, start, left = keys[hit], start[hit], left[hit]
        if not len(left):
            break
        level[left] = number
    return level


def with_levels(texts: DataFrame, model: LanguageModel, then: Callable | None = None, schema: str | None = None) -> DataFrame:
    """``texts`` with ``levels``: for each length, a byte for every token with the level of the n-gram that ends there.

    ``then`` may turn rows of the last pass into a batch with another ``schema``;
    it takes the rows, the piece of their tokens and its levels.
    """
    size = 64 * (1 + int(model.events * BITS_PER_EVENT / BLOCKS / 64))
    step, order = max(1, SLICE_BYTES * 8 // size), model.order
    texts = texts.withColumn("levels", F.lit(None).cast("binary"))
    for low in range(0, BLOCKS, step):
        high = min(BLOCKS, low + step)
        final = then if high == BLOCKS else None
        shared = texts.sparkSession.sparkContext.broadcast(_filter_slice(model.ngrams, low, high, size))

        def run(batches: Iterator[pa.RecordBatch], low=low, high=high, shared=shared, final=final) -> Iterator[pa.RecordBatch]:
            bits = np.frombuffer(shared.value, np.uint8)

            def found(keys: np.ndarray, real: np.ndarray | bool) -> np.ndarray:
                inside = real & (keys >> BLOCK_SHIFT >= low) & (keys >> BLOCK_SHIFT < high)
                different, which = np.unique(keys[inside], return_inverse=True)
                levels = np.zeros(keys.shape, np.uint8)
                levels[inside] = levels_of(different, bits, low, size)[which]
                return levels

            for batch in batches:
                done = 0
                for own in pieces(batch.column("text")):
                    rows = batch.slice(done, len(own.sizes))
                    done += len(own.sizes)
                    keys, real = ngram_keys(own, order)
                    words = np.zeros(len(own.words), np.uint64)
                    words[own.numbers] = keys[0]
                    levels = np.concatenate([own.at_tokens(found(words, True))[None], found(keys[1:], real[1:])])
                    if low:
                        before = [np.frombuffer(x, np.uint8).reshape(order, -1) for x in rows.column("levels").to_pylist()]
                        levels |= np.concatenate(before, axis=1)
                    if final:
                        yield final(rows, own, levels)
                        continue
                    each = [x.tobytes() for x in np.split(levels, own.starts[1:], axis=1)]
                    yield rows.set_column(rows.schema.get_field_index("levels"), "levels", pa.array(each, pa.binary()))

        texts = texts.mapInArrow(run, schema if final else texts.schema)
        if high < BLOCKS:
            texts = texts.checkpoint()
    return texts


def log_probabilities(own: Piece, levels: np.ndarray, total: int, spread: list[float]) -> np.ndarray:
    """Log10 probability of each text from the levels of its n-grams (length, token).

    A word is as likely as its count after the history says, mixed with its
    likelihood after a shorter history in proportion to how many different
    words follow the longer one.  ``total`` is the sum of all single words'
    counts plus one each, and one for unknown words.
    """
    chance = ((COUNT_OF_LEVEL + 1) / total)[levels[0]]
    for power, before, seen in zip(spread, levels, levels[1:]):
        # The edge that opens a text has no history, but does not count either.
        before = np.concatenate([before[:1], before[:-1]])
        history, new = COUNT_OF_LEVEL[before], np.where(COUNT_OF_LEVEL > 0, COUNT_OF_LEVEL ** power, 1)[before]
        chance = (np.minimum(COUNT_OF_LEVEL[seen], history) + new * chance) / (history + new)
    return own.sums(np.log10(np.minimum(chance, 1)))


def _least_frequent(words: DataFrame) -> int:
    """The least power of ``BASE`` that at most ``FREQUENT`` words reach with their counts."""
    found = words.groupBy(F.floor(F.log(BASE, "count")).alias("power")).count().orderBy(F.desc("power")).collect()
    reached = np.cumsum([count for _, count in found])
    fitting = int(np.searchsorted(reached, FREQUENT, "right"))
    return int(np.ceil(BASE ** found[fitting - 1][0])) if fitting else np.iinfo(np.int64).max


def score_texts(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Log10 probability of every text under the model, and under exact counts of single words.

    Takes ``doc_id`` and ``text``.  Returns ``doc_id``, ``n_tokens``,
    ``n_known`` (tokens that the training texts have), ``train_tokens``,
    ``base_score`` and ``score``.  A null or empty text has one token, its end.
    Every row is scored by its own text, also where ids are null or repeat.
    Without training texts each token has probability 1.

    Counts of frequent words, whose number is limited, are broadcast; the
    others are joined.
    """
    spark = documents.sparkSession
    total, order, spread = model.tokens + model.kinds + 1, model.order, model.spread
    least = _least_frequent(model.words)
    frequent = spark.sparkContext.broadcast({bytes(w): c for w, c in model.words.where(F.col("count") >= least).collect()})

    def scored(rows: pa.RecordBatch, own: Piece, levels: np.ndarray) -> pa.RecordBatch:
        counts = np.fromiter(map(frequent.value.get, own.words, repeat(0)), np.int64, len(own.words))
        found = own.sums(own.at_tokens((counts > 0).astype(np.int64)))
        missing = own.at_tokens(counts == 0)
        missing[own.starts] = False
        others = pa.array([own.words[i] for i in own.numbers[missing]], pa.binary())
        ends = np.concatenate([[0], np.cumsum(own.sizes - 1 - found)])
        return pa.RecordBatch.from_arrays(
            [rows.column("row"), rows.column("doc_id"), pa.array(own.sizes - 1), pa.array(found),
             pa.array(own.sums(own.at_tokens(np.log10(counts + 1)))), pa.array(log_probabilities(own, levels, total, spread)),
             pa.ListArray.from_arrays(pa.array(ends, pa.int32()), others)],
            ["row", "doc_id", "n_tokens", "known", "logs", "score", "others"])

    rows = documents.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), F.col("text").cast("string"))
    folder = f"{shared_folder(spark)}/scores-{uuid.uuid4().hex}"
    columns = "row long, doc_id long, n_tokens long, known long, logs double, score double, others array<binary>"
    with_levels(rows, model, scored, columns).write.parquet(folder)
    stored = spark.read.parquet(folder)
    # A word that the training texts lack adds log10(0 + 1) = 0, so it may drop out of the join.
    rare = stored.select("row", F.explode("others").alias("word")).join(model.words.where(F.col("count") < least), "word").groupBy("row").agg(
        F.count("*").alias("more"), F.sum(F.log10(F.col("count") + 1)).alias("more_logs"))
    none = F.lit(0)
    return stored.drop("others").join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("known") + F.coalesce("more", none)).alias("n_known"), F.lit(model.tokens).cast("long").alias("train_tokens"),
        (F.col("logs") + F.coalesce("more_logs", none) - F.col("n_tokens") * F.log10(F.lit(float(total)))).alias("base_score"), "score")


def in_fold(key: Column, number: int, folds: int) -> Column:
    """Whether a key falls in one of ``folds`` folds, by the CRC-32 of its text; a null key is in fold 0."""
    return F.coalesce(F.crc32(key.cast("string")) % folds, F.lit(0)) == number
