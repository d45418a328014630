"""Benchmark passages in training documents, found by winnowing.

A text's fingerprints are the smallest of every ``SPREAD`` consecutive hashes
of ``GRAM``-word runs.  Two texts that share ``GRAM`` + ``SPREAD`` - 1 = 10
words in a row share such a smallest hash, so none is missed although only
about two of seven runs are kept.  Each shared fingerprint gives an alignment
of a document with an item; along it every window of ten item words is
compared with the document's words, which extends the hit as far as the texts
agree.

Everything is built-in column expressions.  The benchmark's fingerprints are
broadcast only after they were counted; documents then need no shuffle to find
their alignments, and only those with alignments carry any into the second
reading.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catchflow.operators.lookups import checked_broadcast

WINDOW_WORDS = 10
GRAM = 5
SPREAD = WINDOW_WORDS - GRAM + 1
PLACE_BITS = 31
# Words are runs of a-z, digits and all characters beyond ASCII, once A-Z are in lower case and the rest is blank.
ASCII = "".join(map(chr, range(128)))
PLAIN = "".join(c.lower() if c.isalnum() else " " for c in ASCII)


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, where ``use`` needs it for every element of an array."""
    return F.transform(F.array(value), use)[0]


def words_of(text: Column) -> Column:
    """The words of a text; none for a null."""
    return F.array_remove(F.split(F.translate(F.coalesce(text.cast("string"), F.lit("")), ASCII, PLAIN), " "), "")


def _runs(words: Column, size: int) -> Column:
    """Every run of ``size`` words as one number: its hash above its place, which takes ``PLACE_BITS`` bits."""
    hashed = F.transform(F.sequence(F.lit(0), F.size(words) - size), lambda i: F.shiftleft(
        F.xxhash64(F.lit(size), *[F.get(words, i + k) for k in range(size)]), PLACE_BITS).bitwiseOR(i.cast("long")))
    return F.when(F.size(words) >= size, hashed).otherwise(F.array().cast("array<bigint>"))


def _winnowed(runs: Column) -> Column:
    """The smallest run of every ``SPREAD`` in a row, each once; none if there are fewer."""
    least = F.transform(F.sequence(F.lit(0), F.size(runs) - SPREAD),
                        lambda i: F.least(*[F.get(runs, i + k) for k in range(SPREAD)]))
    changes = bound(least, lambda all_least: F.filter(
        all_least, lambda x, i: (i == 0) | (x != F.get(all_least, i - 1))))
    return F.when(F.size(runs) >= SPREAD, changes).otherwise(F.array().cast("array<bigint>"))


def _prints(text: Column, short: list[int], item: bool = False) -> Column:
    """Winnowed runs of a text and all its runs of the ``short`` lengths; an ``item`` has these only as a whole."""
    def of(words: Column) -> Column:
        runs = [_runs(words, size) for size in short]
        if item:
            runs = [F.when(F.size(words) == n, r).otherwise(F.array().cast("array<bigint>")) for n, r in zip(short, runs)]
        return F.concat(bound(_runs(words, GRAM), _winnowed), *runs)
    return F.explode(bound(words_of(text), of)).alias("print")


def _windows_met(words: Column, item: Column, shift: Column) -> Column:
    """Where in ``words`` windows of an aligned item's words begin, with their length."""
    size = F.least(F.size(item), F.lit(WINDOW_WORDS))
    first = F.greatest(F.lit(0), -shift)
    last = F.least(F.size(item), F.size(words) - shift) - size
    starts = F.when(last >= first, F.sequence(first, last)).otherwise(F.array().cast("array<int>"))
    met = F.filter(starts, lambda j: reduce(and_, [
        (size <= k) | (F.get(words, j + shift + k) == F.get(item, j + k)) for k in range(WINDOW_WORDS)]))
    return F.transform(met, lambda j: F.struct((j + shift).alias("start"), size.alias("size")))


def _covered(windows: Column) -> Column:
    """Number of words inside any of the windows."""
    start = F.struct(F.lit(0).alias("covered"), F.lit(0).alias("end"))
    return F.aggregate(F.sort_array(windows), start, lambda s, w: F.struct(
        (s["covered"] + F.greatest(F.lit(0), w["start"] + w["size"] - F.greatest(s["end"], w["start"]))).alias("covered"),
        F.greatest(s["end"], w["start"] + w["size"]).alias("end")), lambda s: s["covered"])


def benchmark_hits(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Words of every document that lie in benchmark passages, and the items these come from.

    Returns ``doc_id``, ``n_words``, ``n_hit`` (words inside any window of ten
    consecutive words of an item; an item of one to nine words is one window)
    and ``items`` (ids as sorted strings).  A null or empty text has no words
    and no hits, an item without words hits nothing, and an empty benchmark
    leaves all documents clean.  Rows that share an id count as one text each
    and give a row each; items that share an id count as one item.
    """
    documents = documents.select("doc_id", F.col("text").cast("string").alias("text"))
    # Items may share an id, so a hash of id and text names each.
    benchmark = benchmark.select(F.xxhash64("item_id", "text").alias("item"), "item_id", "text").dropDuplicates(["item"])
    items = benchmark.select("item", "item_id", words_of(F.col("text")).alias("words")).where("size(words) > 0")
    short = sorted(r[0] for r in items.where(F.size("words") < WINDOW_WORDS).select(F.size("words")).distinct().collect())

    hashed = F.shiftright("print", PLACE_BITS).alias("hash")
    place = F.col("print").bitwiseAND((1 << PLACE_BITS) - 1).cast("int")
    item_prints = benchmark.select("item", _prints(F.col("text"), short, item=True)).select(
        hashed, place.alias("item_place"), "item")
    found = documents.select("doc_id", _prints(F.col("text"), short)).select("doc_id", hashed, place.alias("place"))
    aligned = found.join(checked_broadcast(item_prints), "hash").select(
        F.col("doc_id").alias("hit_id"), "item", (F.col("place") - F.col("item_place")).alias("shift"))
    aligned = aligned.groupBy("hit_id", "item").agg(F.collect_set("shift").alias("shifts"))
    # An item's words join once for each document, however often it aligns.
    aligned = aligned.join(checked_broadcast(items), "item").groupBy("hit_id").agg(
        F.collect_list(F.struct("item_id", "shifts", "words")).alias("aligned"))

    def summary(words: Column) -> Column:
        met = F.transform("aligned", lambda a: F.struct(
            a["item_id"].cast("string").alias("item_id"),
            F.flatten(F.transform(a["shifts"], lambda shift: _windows_met(words, a["words"], shift))).alias("windows")))
        return F.struct(F.size(words).cast("long").alias("n_words"),
                        F.filter(met, lambda m: F.size(m["windows"]) > 0).alias("met"))

    joined = documents.join(aligned, F.col("doc_id") == F.col("hit_id"), "left")
    read = joined.select("doc_id", F.explode(F.transform(F.array(words_of(F.col("text"))), summary)).alias("read"))
    windows = F.flatten(F.transform("read.met", lambda m: m["windows"]))
    items_met = F.array_sort(F.array_distinct(F.transform("read.met", lambda m: m["item_id"])))
    return read.select("doc_id", "read.n_words", F.coalesce(_covered(windows), F.lit(0)).cast("long").alias("n_hit"),
                       F.coalesce(items_met, F.array().cast("array<string>")).alias("items"))


def without_benchmark(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows whose text holds no benchmark passage, with all their columns.

    Each row is judged by its own text, also where ids are null or repeated.
    """
    # A struct with a null inside equals another such struct, so rows without an id find their hits too.
    row = F.struct(documents["doc_id"], F.xxhash64(documents["text"].cast("string")).alias("version"))
    hits = benchmark_hits(documents.select(row.alias("doc_id"), "text"), benchmark).where("n_hit > 0")
    hits = hits.select(F.col("doc_id").alias("_hit")).distinct()
    return documents.join(hits, row == hits["_hit"], "left_anti")
