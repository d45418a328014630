"""Near-duplicate documents by SimHash fingerprints and ball hashing.

A document's 64-bit fingerprint has a bit set where more than half of its
word-shingle hashes have it.  Documents are linked if their fingerprints
differ in at most ``max_bits`` bits, and grouped by chains of links.

Candidates meet in the middle: two values at distance ``d`` share a value
within half of ``d`` from both, so each fingerprint emits every variant within
half the distance and those that share a variant are compared.  For 64 bits
and distance 4 a ball has 2,081 variants.  The fingerprint is therefore cut
into three parts, of which one at a time is left out.  Leaving out the part
with most differences takes at least half of them (for up to 4), so the other
two differ in at most 2 bits and a ball of radius 1 over them is enough: some
130 variants instead of 2,081, and still no pair is missed.

Only distinct fingerprints take part, so exact copies cost nothing, and a
group of close fingerprints gives a chain of links instead of all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from catchflow.llm.components import connected_components
from catchflow.llm.words import MIX, mixed, split_words
from catchflow.session import shared_folder

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
PARTS = ((0, 21), (21, 42), (42, 64))
BLOCK = 1 << 15


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text: 0 for one without words."""
    words = split_words(text)[1]
    if not words:
        return 0
    size = min(shingle_words, len(words))
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate([[0], ends[:-1]])[:len(words) - size + 1].tolist()
    stops = (ends[size - 1:] - 1).tolist()
    counts = np.zeros(64, np.int64)
    for at in range(0, len(starts), BLOCK):
        spans = zip(starts[at:at + BLOCK], stops[at:at + BLOCK])
        hashes = np.array([xxh64_intdigest(joined[a:b], SEED) for a, b in spans], ">u8")
        counts += np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(starts)).tobytes(), "big")


def with_fingerprints(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, version, print): a hash of every document's text and its fingerprint, as signed 64-bit integers."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(prints.view(np.int64))], ["doc_id", "version", "print"])

    text = F.col("text").cast("string")
    rows = documents.select(F.col("doc_id").cast("long"), text, F.xxhash64(text).alias("version"))
    return rows.mapInArrow(run, "doc_id long, version long, print long")


def _variants(prints: np.ndarray, radius: int) -> Iterator[np.ndarray]:
    """For each part left out, a row per print with a key for every variant within ``radius`` of the rest."""
    for number, (low, high) in enumerate(PARTS):
        bits = [np.uint64(1 << b) for b in range(64) if not low <= b < high]
        rest = prints & np.bitwise_or.reduce(np.array(bits))
        flips = [np.uint64(0)]
        for _ in range(radius):
            flips = list({int(f) ^ int(b): None for f in flips for b in [0, *bits]})
        flips = np.array([int(f) for f in flips], np.uint64)
        yield mixed((rest[:, None] ^ flips[None, :]) + MIX * np.full(1, number, np.uint64))


def _emit(radius: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            every = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            for at in range(0, len(every), 2000):
                prints = every[at:at + 2000]
                for keys in _variants(prints, radius):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(keys.ravel().view(np.int64)), pa.array(np.repeat(prints, keys.shape[1]).view(np.int64))],
                        ["key", "print"])
    return run


def _bits_apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count(a ^ b)


def _chain(prints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect what any chain of close prints connects: fewer than there are prints."""
    links, left = [], prints
    while len(left) > 1:
        waiting, left = [left[0]], left[1:]
        while waiting and len(left):
            at = waiting.pop()
            near = _bits_apart(left, at) <= max_bits
            links += [(int(at), int(x)) for x in left[near]]
            waiting += list(left[near])
            left = left[~near]
    return links


def _link(max_bits: int):
    """Reads rows sorted by key and gives links between the close prints of each key."""
    def groups(keys: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        order = np.flatnonzero(np.diff(keys)) + 1
        starts, ends = np.concatenate([[0], order]), np.concatenate([order, [len(keys)]])
        size = ends - starts
        pairs = starts[size == 2]
        a, b = prints[pairs], prints[pairs + 1]
        near = _bits_apart(a, b) <= max_bits
        found = [np.stack([a[near], b[near]], 1)]
        for s, e in zip(starts[size > 2], ends[size > 2]):
            if links := _chain(prints[s:e], max_bits):
                found.append(np.array(links, np.uint64))
        both = np.unique(np.concatenate(found), axis=0).view(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(both[:, 0].copy()), pa.array(both[:, 1].copy())], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = prints = np.zeros(0, np.int64)
        for batch in batches:
            keys = np.concatenate([keys, batch.column(0).to_numpy()])
            prints = np.concatenate([prints, batch.column(1).to_numpy()])
            whole = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
            if whole:
                yield groups(keys[:whole], prints[:whole].view(np.uint64))
                keys, prints = keys[whole:], prints[whole:]
        if len(keys):
            yield groups(keys, prints.view(np.uint64))
    return run


def close_prints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect the distinct fingerprints in column ``print`` that differ in few bits."""
    radius = (2 * max_bits // 3 + 1) // 2
    keys = prints.select("print").mapInArrow(_emit(radius), "key long, print long")
    return keys.repartition("key").sortWithinPartitions("key").mapInArrow(_link(max_bits), "a long, b long").distinct()


def _grouped(documents: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """(doc_id, version, print, component_id) of every row with an id."""
    shared_folder(documents.sparkSession)
    prints = with_fingerprints(documents.where(F.col("doc_id").isNotNull()), shingle_words).checkpoint()
    distinct = prints.groupBy("print").agg(F.min("doc_id").alias("least_id"))
    groups = connected_components(close_prints(distinct, max_bits))
    least = (distinct.join(groups.withColumnRenamed("node", "print"), "print", "left")
             .withColumn("component", F.coalesce("component", "print")).checkpoint())
    # Stored, so that the join can split a group that holds much of the fingerprints.
    ids = least.groupBy("component").agg(F.min("least_id").alias("component_id")).checkpoint()
    named = least.join(ids, "component").select("print", "component", "component_id")
    return prints.join(named, "print")


def near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Fingerprint and group of every document.

    Returns ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``, the smallest doc_id that chains of links reach.  Texts
    that are null, empty or blank have fingerprint zero and are linked like
    any other; repeated ids keep a row each; documents with a null id are left
    out.  Other columns are ignored.
    """
    return _grouped(documents, shingle_words, max_bits).select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def without_near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row of each group, that with the smallest id; columns stay, and so do rows with a null id.

    Rows are judged by their own text, also where an id occurs more than once.
    Of several texts with the smallest id that with the least hash stays, and
    of rows equal in id and text any one.
    """
    rows = _grouped(documents, shingle_words, max_bits).groupBy("component", "component_id", "doc_id", "version").agg(
        F.count("*").alias("copies")).checkpoint()
    first = rows.where("doc_id = component_id").groupBy("component").agg(F.min("version").alias("first")).checkpoint()
    kept = (F.col("doc_id") == F.col("component_id")) & (F.col("version") == F.col("first"))
    judged = rows.join(first, "component").where(~kept | (F.col("copies") > 1)).select(
        F.col("doc_id").alias("_id"), F.col("version").alias("_version"), kept.alias("_kept")).checkpoint()
    doc_id, version = documents["doc_id"].cast("long"), F.xxhash64(documents["text"].cast("string"))
    single = documents.join(judged, (doc_id == judged["_id"]) & (version == judged["_version"]), "left_anti")
    repeated = judged.where("_kept")
    if repeated.isEmpty():
        return single
    again = documents.join(repeated, (doc_id == repeated["_id"]) & (version == repeated["_version"])).select(
        repeated["_id"], repeated["_version"], F.struct(*[documents[c] for c in documents.columns]).alias("row"))
    again = again.dropDuplicates(["_id", "_version"])
    return single.union(again.select(*[F.col("row")[c].alias(c) for c in documents.columns]))
