"""URL filtering by rules and an exact list of hosts in a cascade of Bloom filters.

A Bloom filter of the listed hosts also lets some others through.  As all
hosts of the corpus are known, these are put into a second filter, the listed
hosts that this one catches by mistake into a third, and so on until no
mistake is left.  The first filter that lacks a host then tells whether it is
listed, exactly and without a join.

A hash deals the hosts to parts of about a million, and one task builds the
whole cascade of a part.  The driver gathers only the packed filters and
broadcasts them in slices of limited size; the pages whose hosts belong to a
slice are judged with it.  A list of any length is thus filtered exactly.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catchflow.llm.words import MIX, mixed
from catchflow.session import shared_folder

# Rules as (verdict, host with path); the longest that fits a URL decides.
RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)
# Names of hosts known for advertising, gambling and spam.
UNWANTED_NAMES = ("ads-track", "adult-x", "casino-win", "cheap-pills", "free-bets", "spam-farm")
BITS_PER_KEY = 10
PROBES = 5
# Hosts of the corpus that share a cascade, and the most bytes of filters that one broadcast holds.
PART_HOSTS = 1_000_000
SLICE_BYTES = 128 << 20


def with_host_and_path(pages: DataFrame) -> DataFrame:
    """(page_id, host, path): both empty for a null URL or one without ``://``."""
    host = F.regexp_extract("url", r"(?s)^.*?://([^/?#]*)", 1)
    path = F.regexp_extract("url", r"(?s)^.*?://[^/?#]*([^?#]*)", 1)
    host = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return pages.select("page_id", F.coalesce(host, F.lit("")).alias("host"), F.coalesce(path, F.lit("")).alias("path"))


def _passes(bits: np.ndarray, level: int, keys: np.ndarray) -> np.ndarray:
    """Whether a filter lets each key through."""
    at = _places(keys, level, len(bits) * 8)
    return ((bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1).all(1)


def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    """A row of ``PROBES`` bit numbers for each key, a row of two 64-bit hashes; every level has its own."""
    first = mixed(keys[:, 0] + MIX * np.full(1, level, np.uint64))
    step = mixed(keys[:, 1] ^ first) | np.uint64(1)
    return (first[:, None] + np.arange(PROBES, dtype=np.uint64) * step[:, None]) % np.uint64(size)


def cascade(inside: np.ndarray, outside: np.ndarray) -> list[np.ndarray]:
    """Packed filters that tell the keys ``inside`` from those ``outside``.

    Each level holds the keys that passed all levels before on the wrong side.
    """
    levels: list[np.ndarray] = []
    while len(inside):
        flags = np.zeros(max(64, -(-len(inside) * BITS_PER_KEY // 64) * 64), bool)
        flags[_places(inside, len(levels), len(flags)).ravel()] = True
        bits = np.packbits(flags, bitorder="little")
        inside, outside = outside[_passes(bits, len(levels), outside)], inside
        levels.append(bits)
    return levels


def contains(levels: Sequence[np.ndarray], keys: np.ndarray) -> np.ndarray:
    """Whether each key is listed: the number of filters passed before the first miss is odd."""
    passed, alive = np.zeros(len(keys), np.int64), np.ones(len(keys), bool)
    for level, bits in enumerate(levels):
        alive &= _passes(bits, level, keys)
        passed += alive
    return passed % 2 == 1


def _keys(frame: pd.DataFrame) -> np.ndarray:
    return frame[["first", "second"]].to_numpy(np.int64).view(np.uint64)


def build_filters(hosts: DataFrame, parts: int) -> DataFrame:
    """(part, levels) from ``first``, ``second``, ``part`` and ``listed`` of every host of the corpus."""
    def build(frame: pd.DataFrame) -> pd.DataFrame:
        keys, listed = _keys(frame), frame["listed"].to_numpy(bool)
        levels = [bits.tobytes() for bits in cascade(keys[listed], keys[~listed])]
        return pd.DataFrame({"part": frame["part"].iloc[:1], "levels": [levels]})

    return hosts.repartition(parts, "part").groupBy("part").applyInPandas(build, "part long, levels array<binary>")


def _slices(filters: DataFrame, parts: int) -> Iterator[tuple[int, int]]:
    """First and last part of every slice; together they cover all parts."""
    size = F.aggregate("levels", F.lit(0), lambda total, bits: total + F.length(bits))
    sizes = dict(filters.select("part", size).collect())
    first = held = 0
    for part in range(parts):
        if part > first and held + sizes.get(part, 0) > SLICE_BYTES:
            yield first, part - 1
            first, held = part, 0
        held += sizes.get(part, 0)
    yield first, parts - 1


def _with_listed(pages: DataFrame, filters: DataFrame) -> DataFrame:
    """``pages`` with whether the filters hold their ``key``, the hashes and part of the host."""
    levels = {r.part: [np.frombuffer(bits, np.uint8) for bits in r.levels] for r in filters.collect()}
    sent = pages.sparkSession.sparkContext.broadcast(levels)

    @F.pandas_udf("boolean")
    def is_listed(frame: pd.DataFrame) -> pd.Series:
        keys, part, found = _keys(frame), frame["part"].to_numpy(), np.zeros(len(frame), bool)
        for one in np.unique(part):
            found[part == one] = contains(sent.value.get(one, ()), keys[part == one])
        return pd.Series(found)

    return pages.withColumn("unwanted", is_listed("key"))


def fitting_rule(rules: Sequence[tuple[str, str]], host: Column, path: Column) -> Column:
    """(verdict, rule) of the longest rule for the host or a domain above it and the start of the path."""
    chosen = F.lit(None).cast("struct<verdict:string,rule:string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        domain, slash, start = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + start)
        chosen = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))).otherwise(chosen)
    return chosen


def judge_urls(pages: DataFrame, listed: DataFrame, rules: Sequence[tuple[str, str]] = RULES) -> DataFrame:
    """Allow or block every page by its URL.

    Takes ``page_id`` and ``url``, and unwanted hosts in column ``host`` of
    ``listed``.  Returns ``page_id``, ``host``, ``path``, ``rule`` (null if
    none fits) and ``verdict``: the rule's, else ``block`` for a listed host
    and ``allow`` for any other.  A null URL has an empty host and path.
    Repeated rows keep a row each, other columns are ignored, and an empty
    list blocks nothing.
    """
    shared_folder(pages.sparkSession)
    read = with_host_and_path(pages)
    known = read.select("host", F.lit(False).alias("listed")).union(
        listed.where("host is not null").select("host", F.lit(True).alias("listed")))
    # Two independent hashes, so that hosts which share one of them are still told apart.
    hashes = F.xxhash64("host").alias("first"), F.xxhash64(F.lit(1), "host").alias("second")
    hosts = known.groupBy(*hashes).agg(F.max("listed").alias("listed")).checkpoint()
    parts = -(-hosts.count() // PART_HOSTS) or 1
    part = F.pmod("first", F.lit(parts)).alias("part")
    filters = build_filters(hosts.select("*", part), parts).checkpoint()

    keyed = read.select("*", *hashes).select("page_id", "host", "path", F.struct("first", "second", part).alias("key"))
    judged = reduce(DataFrame.union, [
        _with_listed(keyed.where(F.col("key.part").between(*ends)), filters.where(F.col("part").between(*ends)))
        for ends in _slices(filters, parts)])
    judged = judged.withColumn("fit", fitting_rule(rules, F.col("host"), F.col("path")))
    method = F.when(F.col("unwanted"), "block").otherwise("allow")
    return judged.select("page_id", "host", "path", F.col("fit.rule").alias("rule"),
                         F.coalesce("fit.verdict", method).alias("verdict"))


def unwanted_hosts(pages: DataFrame, names: Sequence[str] = UNWANTED_NAMES) -> DataFrame:
    """The hosts of ``pages`` that have one of ``names`` between their dots."""
    hosts = with_host_and_path(pages).select("host").distinct()
    return hosts.where(F.arrays_overlap(F.split("host", r"\."), F.array(*map(F.lit, names))))
