"""Fill-in-the-middle examples: texts cut in three and put together with the middle last.

Cuts lie between tokens, so a text's tokens must be counted before they can be
drawn.  Many texts share passages.  A rolling hash therefore splits texts into
chunks whose borders depend on the letters around them alone, so that a shared
passage gives the same chunks everywhere.  Each task keeps the token count of
the chunks it met and whether letters stand at their two ends; the counts of a
text follow from those of its chunks, and only the chunk that holds a cut is
read again.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TOKEN = re.compile("[A-Za-z]+|[^A-Za-z]")
# Marks before the beginning, the end and the middle of a text.
MARKS = ("<P>", "<S>", "<M>")
# The rolling hash spans this many characters, and one place in 256 ends a chunk.
SPAN = 16
ENDS_BELOW = 1 << 24
SHORTEST = 64
# Longer chunks are counted but not kept; a full store is emptied.
LONGEST_KEPT = 4096
CHUNKS_KEPT = 100_000
# Characters hashed at a time.
PIECE = 1 << 20


def chunk_ends(text: str) -> list[int]:
    """Places where the chunks of a text end, decided by the ``SPAN`` characters before each."""
    ends, last = [], 0
    for start in range(0, len(text), PIECE):
        before = max(0, start - SPAN + 1)
        hashes = np.frombuffer(text[before:start + PIECE].encode("utf-32-le", "surrogatepass"), np.uint32) * np.uint32(0x9E3779B1)
        factor, reach = 0x85EBCA6B, 1
        while reach < SPAN:
            further = hashes.copy()
            further[reach:] += hashes[:-reach] * np.uint32(factor)
            hashes, factor, reach = further, factor * factor % (1 << 32), 2 * reach
        hashes = (hashes ^ (hashes >> np.uint32(15))) * np.uint32(0xC2B2AE35)
        for at in (np.flatnonzero(hashes[start - before:] < ENDS_BELOW) + start + 1).tolist():
            if at - last >= SHORTEST:
                ends.append(at)
                last = at
    return ends if last == len(text) else [*ends, len(text)]


class Chunks(dict):
    """For each chunk by its whole content: tokens, and whether it starts and ends with a letter."""

    def __missing__(self, chunk: str) -> tuple[int, bool, bool]:
        found = (len(TOKEN.findall(chunk)), *(x.isascii() and x.isalpha() for x in (chunk[0], chunk[-1])))
        if len(chunk) <= LONGEST_KEPT:
            if len(self) >= CHUNKS_KEPT:
                self.clear()
            self[chunk] = found
        return found


class TokenPlaces:
    """Number of tokens of a text, and where each of them starts."""

    def __init__(self, text: str, known: Chunks):
        self.text, self.starts, self.before, self.joined = text, [], [], []
        self.count, start, open_word = 0, 0, False
        for end in chunk_ends(text):
            tokens, opens, closes = known[text[start:end]]
            joined = open_word and opens
            self.starts.append(start)
            self.before.append(self.count)
            self.joined.append(joined)
            self.count += tokens - joined
            start, open_word = end, closes

    def place(self, token: int) -> int:
        """Characters before the given token (from 0); the length of the text for the token after the last."""
        if token == self.count:
            return len(self.text)
        at = bisect_right(self.before, token) - 1
        inside = TOKEN.finditer(self.text, self.starts[at])
        return next(islice(inside, token - self.before[at] + self.joined[at], None)).start()


def _cuts(columns: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """Tokens of each text, and the characters before its two cuts, drawn by two large numbers."""
    known = Chunks()
    for texts, *draws in columns:
        found = []
        for text, *drawn in zip(texts, *(d.to_pylist() for d in draws)):
            tokens = TokenPlaces(text.as_py(), known)
            found.append((tokens.count, *map(tokens.place, sorted(d % (tokens.count + 1) for d in drawn))))
        columns_out = np.array(found, np.int64).reshape(-1, 3).T
        yield pa.StructArray.from_arrays([pa.array(c) for c in columns_out], ["n", "first", "second"])


def _draw(key: Column, seed: int, number: int) -> Column:
    """The given 32-bit number drawn for a key: a group of eight digits of its SHA-256."""
    digits = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return F.conv(F.substring(digits, 8 * number + 1, 8), 16, 10).cast("long")


def fill_in_middle(documents: DataFrame, seed: int = 1, plain_percent: int = 10, suffix_first_percent: int = 20,
                   marks: tuple[str, str, str] = MARKS) -> DataFrame:
    """Every text with its middle moved to the end, so that a model learns to fill gaps.

    Takes ``doc_id`` and ``text``.  Returns ``doc_id``, ``n`` (tokens: runs of
    ASCII letters, and any other character), ``form``, ``prefix_chars``,
    ``middle_chars`` and ``output``.  The form is ``psm`` (beginning, end,
    middle), ``spm`` (end, beginning, middle) or ``plain`` for a text left as
    it is, which has null character counts.  Form and cuts are drawn from the
    id, so repeated ids are cut alike relative to their length, and rows
    without id draw as if it were empty.  Null and empty texts, and those that
    hold one of the ``marks``, stay plain; a null text counts as empty.
    """
    prefix_mark, suffix_mark, middle_mark = map(F.lit, marks)
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    key = F.col("doc_id")
    cuts = F.arrow_udf(_cuts, "n long, first long, second long")
    rows = documents.select("doc_id", text.alias("text"), cuts(text, _draw(key, seed, 0), _draw(key, seed, 1)).alias("cut"))
    marked = (F.col("text") == "") | F.col("text").contains(prefix_mark) | F.col("text").contains(suffix_mark) | (
        F.col("text").contains(middle_mark))
    form = F.when(marked | (_draw(key, seed, 2) % 100 >= 100 - plain_percent), "plain").when(
        _draw(key, seed, 3) % 100 < suffix_first_percent, "spm").otherwise("psm")
    first, second = F.col("cut.first"), F.col("cut.second")
    prefix = F.concat(prefix_mark, F.substr("text", F.lit(1), first))
    suffix = F.concat(suffix_mark, F.substr("text", second + 1))
    middle = F.concat(middle_mark, F.substr("text", first + 1, second - first))
    cut = F.col("form") != "plain"
    return rows.withColumn("form", form).select(
        "doc_id", "cut.n", "form", F.when(cut, first).alias("prefix_chars"), F.when(cut, second - first).alias("middle_chars"),
        F.when(F.col("form") == "psm", F.concat(prefix, suffix, middle)).when(
            F.col("form") == "spm", F.concat(suffix, prefix, middle)).otherwise(F.col("text")).alias("output"))


def restored(output: Column, form: Column, marks: tuple[str, str, str] = MARKS) -> Column:
    """The text that an output of :func:`fill_in_middle` was made from."""
    parts = F.split(output, "|".join(rf"\Q{mark}\E" for mark in marks), -1)
    return F.when(form == "psm", F.concat(parts[1], parts[3], parts[2])).when(
        form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output)
