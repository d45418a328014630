"""Byte-pair encoding as a streaming transducer, and its decoder.

Merging a word pair by pair needs the whole word.  Here a word of any length
passes through a short buffer: a token is emitted as soon as no later text can
change it.  How far ahead a change can reach follows from the merge list.  A
merge can only be upset by an earlier-ranked merge that takes its last part
away, that one again only by a still earlier one to its right, and so on, so
the longest such chain bounds the lookahead (:func:`sufficient_lookahead`).

Words repeat, so each task keeps the tokens of those it met, up to a limit.
Vocabulary files have the JSON layout of the public ``tokenizers`` library.
"""

from __future__ import annotations

import codecs
import json
import os
import unicodedata
from array import array
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from functools import cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORDS_KEPT = 300_000
# Characters written to the decoded text at a time.
PIECES = 1 << 16


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return [chr(b) if b in plain else chr(256 + rest.index(b)) for b in range(256)]


def sufficient_lookahead(merges: list[tuple[str, str]]) -> int:
    """Letters after a token's end that can still decide whether it is formed."""
    ranks: dict[str, list[int]] = {}
    reaches: dict[str, list[int]] = {}
    inner: dict[str, int] = {}

    def reach(token: str, rank: int) -> int:
        """How far beyond ``token`` lies what can upset it before ``rank``."""
        at = bisect_left(ranks.get(token, []), rank)
        return max(inner.get(token, 0), reaches[token][at - 1] if at else 0)

    longest = 0
    for rank, (left, right) in enumerate(merges):
        size = len(right.removesuffix("</w>"))
        far = size + reach(right, rank)
        known = reaches.setdefault(left, [])
        ranks.setdefault(left, []).append(rank)
        known.append(max(far, known[-1] if known else 0))
        inner.setdefault(left + right, max(reach(right, rank), reach(left, rank) - size))
        longest = max(longest, far)
    return longest


class Words(dict):
    """The token ids of each word, as little-endian 32-bit integers."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]], word_end: str):
        super().__init__()
        self.vocabulary, self.word_end = vocabulary, word_end
        self.ranks = {pair: rank for rank, pair in enumerate(merges)}
        self.lookahead = sufficient_lookahead(merges)
        self.letters = byte_letters()

    def merged(self, parts: list[str]) -> list[str]:
        """``parts`` after all merges, the earliest-ranked pair first."""
        ranks, none = self.ranks, len(self.ranks)
        while len(parts) > 1:
            found = [ranks.get(pair, none) for pair in zip(parts, parts[1:])]
            best = min(found)
            if best == none:
                break
            at = found.index(best)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def tokens(self, letters: Iterable[str]) -> Iterator[str]:
        """The tokens of one word, whose last letter carries the word end, with a bounded buffer."""
        buffer: list[str] = []
        room = 2 * self.lookahead + 64
        for letter in letters:
            buffer.append(letter)
            if len(buffer) > room:
                done = 0
                for token in self.merged(buffer.copy()):
                    if done + len(token) + self.lookahead >= len(buffer):
                        break
                    done += len(token)
                    yield token
                buffer = buffer[done:]
        yield from self.merged(buffer)

    def __missing__(self, word: str) -> bytes:
        raw = word.encode()
        spelled = (self.letters[b] + (self.word_end if i == len(raw) else "") for i, b in enumerate(raw, 1))
        ids = array("I", (self.vocabulary[t] for t in self.tokens(spelled) if t in self.vocabulary)).tobytes()
        if len(raw) <= 64:
            if len(self) >= WORDS_KEPT:
                self.clear()
            self[word] = ids
        return ids


class Tokenizer:
    """Encoder and decoder for one vocabulary file with word ends and lower-case text."""

    def __init__(self, definition: str):
        read = json.loads(definition)
        model = read["model"]
        merges = [tuple(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
        self.words = Words(model["vocab"], merges, model["end_of_word_suffix"])
        self.special = {t["content"]: array("I", [t["id"]]).tobytes() for t in read["added_tokens"]}
        self.marks = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        split = next(p for p in read["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.pattern = regex.compile(split["pattern"]["Regex"])
        self.pieces = {i: t.encode() for t, i in [*model["vocab"].items(), *((t["content"], t["id"]) for t in read["added_tokens"])]}

    def encode(self, text: str) -> bytes:
        """Token ids of ``text`` as little-endian 32-bit integers."""
        parts = self.marks.split(text) if self.marks else [text]
        return b"".join(self.special[p] if i % 2 else self._plain(p) for i, p in enumerate(parts))

    def _plain(self, text: str) -> bytes:
        # A capital sigma has one lower-case form here, wherever in a word it stands.
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        return b"".join(map(self.words.__getitem__, self.pattern.findall(text)))

    def decode(self, ids: bytes) -> str:
        """The tokens' spelling with blanks between them, as the vocabulary defines no other joining.

        Bytes go through an incremental UTF-8 decoder, which holds back a
        character until its last byte has come.
        """
        reader, numbers, parts = codecs.getincrementaldecoder("utf-8")("replace"), memoryview(ids).cast("I"), []
        for at in range(0, len(numbers), PIECES):
            parts.append(reader.decode(b" " * bool(at) + b" ".join(map(self.pieces.__getitem__, numbers[at:at + PIECES]))))
        return "".join([*parts, reader.decode(b"", True)])


@cache
def _tokenizer(definition: str) -> Tokenizer:
    return Tokenizer(definition)


def read_definition(documents: DataFrame, vocabulary: str | None) -> str:
    """The text of a vocabulary file; by default the word-level one in the folder that TOKENIZER_DIR names."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        return file.read()


def with_tokens(documents: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """(doc_id, tokens, decoded) for every document.

    ``tokens`` holds the ids as little-endian unsigned 32-bit integers and
    ``decoded`` what they decode to.  Null and empty texts have no tokens.
    Every row gives a row, also with a null or repeated id.
    """
    definition = documents.sparkSession.sparkContext.broadcast(read_definition(documents, vocabulary))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(definition.value)
        for batch in batches:
            for at in range(0, len(batch), 200):
                part = batch.slice(at, 200)
                ids = [tokenizer.encode(t.as_py() or "") for t in part.column(1)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(ids, pa.binary()), pa.array(map(tokenizer.decode, ids), pa.string())],
                    ["doc_id", "tokens", "decoded"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    rows = documents.select("doc_id", F.col("text").cast("string"))
    return rows.mapInArrow(run, f"doc_id {kind}, tokens binary, decoded string")


def digests(encoded: DataFrame) -> DataFrame:
    """Token counts and SHA-256 digests of what :func:`with_tokens` gives."""
    return encoded.select("doc_id", (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"),
                          F.sha2("tokens", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
