"""Passages repeated across documents: paragraph MinHash, exact comparison, and classes by connected components.

1. A paragraph is any ``GRAM + SPREAD - 1`` = 20 words in a row, taken at every
   word, as passages begin anywhere.  Its MinHash is the least hash of its runs
   of ``GRAM`` words.  Neighbouring paragraphs mostly have the same one, so a
   text has about one for every six words.  One band of one hash is enough for
   high recall: equal paragraphs always collide, and a passage of similarity
   0.8 always holds an unchanged paragraph, as a changed word alters five of
   its 5-word shingles.
2. A colliding paragraph is joined with the document of smallest id that has it,
   and with no other, so work grows with the number of paragraphs, however many
   documents share one.  Copies of whole texts are told by their hashes and not
   compared at all.
3. Collisions of a document that follow each other in the same keeper make one
   stretch.  Near copies often share an edit with some third document; such
   collisions inside a longer stretch that agrees well are not compared again.
4. Both texts of a stretch are followed word by word to where they part for
   good, across changed, added and missing words.  The least length and the
   exact Jaccard similarity of shingles apply to the whole passage.
5. Passages that overlap in the document that keeps them form one class, found
   as connected components.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catchflow.llm.components import connected_components
from catchflow.llm.words import run_hashes, split_words, word_hashes, word_starts
from catchflow.session import shared_folder

GRAM = 10
SPREAD = 11
SHINGLE_WORDS = 5
SIMILARITY = 0.8
MIN_WORDS = 20
# Words of either text that a change may take, and words that must agree after it.
GAP = 16
AGREE = 3
# A stretch is cut after this many words, and compared with so many words around it.
BLOCK = 4096
MARGIN = 64
# Fewest words between two changes in a passage of similarity 0.8.
WORDS_PER_CHANGE = 45
STRETCH = "doc_id long, kept_in long, low int, high int, k_low int, k_high int, seeds array<int>"
SPAN = "doc_id long, version long, removed boolean, first long, last long, start long, stop long, kept_in long, origin long"


def _batch(arrays: dict[str, np.ndarray]) -> pa.RecordBatch:
    flat = [pa.array(a.view(np.int64) if a.dtype == np.uint64 else a) for a in arrays.values()]
    return pa.RecordBatch.from_arrays(flat, list(arrays))


def anchors(hashes: np.ndarray, gram: int = GRAM, spread: int = SPREAD) -> tuple[np.ndarray, np.ndarray]:
    """Hash and place of the least run of every ``spread`` in a row, each once.

    A place is the number of the run's first word above two bytes that stand
    for the words before and after the run, 0 where the text has too few.
    """
    if len(hashes) < gram + spread - 1:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    runs = run_hashes(hashes, gram)
    count = len(runs) - spread + 1
    least, place = runs[:count].copy(), np.arange(count)
    for i in range(1, spread):
        less = runs[i:i + count] < least
        least[less] = runs[i:i + count][less]
        place[less] = np.flatnonzero(less) + i
    place = place[np.concatenate([[True], place[1:] != place[:-1]])]
    side = spread // 2
    marks = np.concatenate([np.zeros(side, np.int64), (run_hashes(hashes, side) % np.uint64(255)).astype(np.int64) + 1,
                            np.zeros(gram + side, np.int64)])
    return runs[place], place << 16 | marks[place] << 8 | marks[place + gram + side]


def _anchors(gram: int, spread: int, first_only: bool):
    """Anchors of all texts; with ``first_only`` one row per anchor and batch, with its first and last document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, docs, places = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                key, place = anchors(word_hashes(split_words(text.as_py())[1]), gram, spread)
                keys.append(key)
                docs.append(np.full(len(key), doc_id, np.int64))
                places.append(place)
            key, doc, place = np.concatenate(keys), np.concatenate(docs), np.concatenate(places)
            if not first_only:
                yield _batch({"key": key, "doc_id": doc, "place": place})
            elif len(key):
                order = np.lexsort((place, doc, key))
                key, doc, place = key[order], doc[order], place[order]
                at = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
                last = doc[np.append(at[1:], len(key)) - 1]
                yield _batch({"key": key[at], "doc_id": doc[at], "place": place[at], "last": last})
    return run


def _by_first_column(work: Callable[[np.ndarray], pa.RecordBatch]):
    """Gives ``work`` sorted rows (a column each) so that no value of the first column is divided."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = None
        for batch in batches:
            rows = np.stack([c.to_numpy() for c in batch.columns])
            rows = rows if kept is None else np.concatenate([kept, rows], 1)
            whole = int(np.searchsorted(rows[0], rows[0, -1])) if rows.shape[1] else 0
            if whole:
                yield work(rows[:, :whole])
            kept = rows[:, whole:]
        if kept is not None and kept.shape[1]:
            yield work(kept)
    return run


def _shared(rows: np.ndarray) -> pa.RecordBatch:
    """Of rows sorted by key, document and place, the first of each key that several documents have."""
    at = np.flatnonzero(np.concatenate([[True], rows[0, 1:] != rows[0, :-1]]))
    use = np.maximum.reduceat(rows[3], at) > rows[1, at]
    key, doc, place = rows[:3, at[use]]
    return _batch({"key": key, "kept_in": doc, "origin": place})


def _stretches(gram: int, spread: int):
    """Stretches to compare, from the collisions (document, keeper, place, place in the keeper) of whole documents."""
    def work(rows: np.ndarray) -> pa.RecordBatch:
        doc, keeper, place, origin = rows[:, np.lexsort((rows[3], rows[2], rows[1], rows[0]))]
        step, moved = np.diff(place), np.diff(place - origin)
        new = np.concatenate([[True], (doc[1:] != doc[:-1]) | (keeper[1:] != keeper[:-1]) | (step > gram + 2 * spread)
                              | (np.abs(moved) > GAP) | (place[1:] // BLOCK != place[:-1] // BLOCK)])
        changed = np.concatenate([[True], (step > spread) | (moved != 0)])
        at = np.flatnonzero(new)
        low, high = place[at], np.maximum.reduceat(place, at) + gram
        k_low, k_high = np.minimum.reduceat(origin, at), np.maximum.reduceat(origin, at) + gram
        good = np.add.reduceat((changed & ~new).astype(np.int64), at) * WORDS_PER_CHANGE <= high - low
        # One number line for all documents, so that a running maximum never reaches into the next one.
        line = np.cumsum(np.concatenate([[0], doc[at][1:] != doc[at][:-1]])) << 32
        order = np.lexsort((keeper[at], -high, line + low))
        reach = np.maximum.accumulate(np.concatenate([[-1], np.where(good, line + high, -1)[order][:-1]]))
        use = np.zeros(len(at), bool)
        use[order] = reach < (line + high)[order]
        number = np.cumsum(new) - 1
        seeds = np.flatnonzero((changed | new) & use[number])
        ends = np.concatenate([[0], np.cumsum(np.bincount(number[seeds], minlength=len(at))[use])]) * 2
        both = np.stack([place[seeds], origin[seeds]], 1).ravel().astype(np.int32)
        # The keeper's ends are rounded, so that many copies ask for the same few stretches of it.
        bounds = [np.maximum(0, low - MARGIN), high + MARGIN, np.maximum(0, k_low // MARGIN - 1) * MARGIN,
                  (k_high // MARGIN + 2) * MARGIN]
        columns = [pa.array(doc[at][use]), pa.array(keeper[at][use]), *(pa.array(b[use].astype(np.int32)) for b in bounds),
                   pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(both))]
        return pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in STRETCH.split(", ")])
    return _by_first_column(work)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The wanted stretches of words of each text, with the byte at which each begins."""
    for batch in batches:
        rows = []
        for doc_id, version, text, wanted in zip(*(c.to_pylist() for c in batch.columns)):
            data = split_words(text)[0]
            begins = np.append(word_starts(data), len(data))
            for span in wanted:
                a, b = (int(begins[min(span[k], len(begins) - 1)]) for k in ("low", "high"))
                rows.append((doc_id, span["low"], span["high"], version, a, data[a:b]))
        columns = list(zip(*rows)) or [()] * 6
        kinds = [pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                         ["id", "low", "high", "version", "at", "words"])


def _follow(a: np.ndarray, b: np.ndarray) -> list[tuple[int, int, int]]:
    """Runs (place in a, place in b, length) of equal words from the start on, across small changes."""
    found, i, j = [], 0, 0
    next_a, next_b = run_hashes(a, AGREE), run_hashes(b, AGREE)
    while True:
        size = min(len(a) - i, len(b) - j)
        other = np.flatnonzero(a[i:i + size] != b[j:j + size])
        size = int(other[0]) if len(other) else size
        if size:
            found.append((i, j, size))
        i, j = i + size, j + size
        skips = np.argwhere(next_a[i:i + GAP + 1, None] == next_b[None, j:j + GAP + 1])
        if not len(skips) or min(len(a) - i, len(b) - j) < AGREE:
            return found
        skip = skips[skips.sum(1).argmin()]
        i, j = i + int(skip[0]), j + int(skip[1])


def common_passages(a: np.ndarray, b: np.ndarray, seeds: list[tuple[int, int]], least: float = SIMILARITY,
                    min_words: int = MIN_WORDS) -> list[tuple[int, int, int, int]]:
    """Passages (first and last + 1 in a, the same in b) around ``seeds``, places in a and b that lie in equal runs."""
    passages, done = [], 0
    for x, y in seeds:
        if x < done or x >= len(a) or y >= len(b) or a[x] != b[y]:
            continue
        room = min(x, y)
        other = np.flatnonzero(a[x - room:x] != b[y - room:y])
        back = room - 1 - int(other[-1]) if len(other) else room
        x, y = x - back, y - back
        before = [(x - p - n, y - q - n, n) for p, q, n in reversed(_follow(a[:x][::-1], b[:y][::-1]))]
        runs = np.array(before + _follow(a[x:], b[y:]), np.int64)
        runs[len(before):, :2] += (x, y)
        done = int(runs[-1, 0] + runs[-1, 2])
        begin, end = runs[:, :2], runs[:, :2] + runs[:, 2:]
        common = np.concatenate([[0], np.cumsum(np.maximum(0, runs[:, 2] - SHINGLE_WORDS + 1))])
        for k in range(len(runs)):
            # Passages from run k to each later one; the longest that is similar enough holds the others.
            sizes, same = end[k:] - begin[k], common[k + 1:] - common[k]
            every = np.maximum(1, sizes - SHINGLE_WORDS + 1).sum(1)
            good = np.flatnonzero((same >= least * (every - same)) & (sizes.min(1) >= min_words))
            if len(good):
                passages.append((int(begin[k, 0]), int(end[k + good[-1], 0]), int(begin[k, 1]), int(end[k + good[-1], 1])))
                if k + good[-1] == len(runs) - 1:
                    break
    return passages


def _compare(least: float, min_words: int):
    """Passages that two stretches share: a row for the copy and one for the document that keeps it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, low, version, at, words, kept_in, k_low, k_version, k_at, k_words, seeds in zip(
                    *(c.to_pylist() for c in batch.columns)):
                a, b = word_hashes(words.split()), word_hashes(k_words.split())
                starts = [(x - low, y - k_low) for x, y in zip(seeds[::2], seeds[1::2])]
                found = common_passages(a, b, starts, least, min_words)
                if not found:
                    continue
                begins, k_begins = (np.append(word_starts(w), len(w)) + s for w, s in ((words, at), (k_words, k_at)))
                for p, q, r, s in found:
                    origin = int(k_begins[r])
                    rows.append((doc, version, True, low + p, low + q, int(begins[p]), int(begins[q]), kept_in, origin))
                    rows.append((kept_in, k_version, False, k_low + r, k_low + s, origin, int(k_begins[s]), kept_in, origin))
            columns = list(zip(*rows)) or [()] * 9
            kinds = [pa.bool_() if n == 2 else pa.int64() for n in range(9)]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                             [c.split()[0] for c in SPAN.split(", ")])
    return run


def _joined(spans: list[dict]) -> list[dict]:
    """Overlapping and touching spans as one, named after the smallest document that keeps any of it."""
    whole: list[dict] = []
    for span in sorted(spans, key=lambda s: (s["first"], s["kept_in"], s["origin"])):
        if whole and span["first"] <= whole[-1]["last"]:
            one = whole[-1]
            if span["last"] > one["last"]:
                one |= {"last": span["last"], "stop": span["stop"]}
            if span["kept_in"] < one["kept_in"]:
                one |= {"kept_in": span["kept_in"], "origin": span["origin"]}
        else:
            whole.append(dict(span))
    return whole


def _without(spans: list[dict], removed: list[dict]) -> Iterator[dict]:
    """What ``removed`` leaves of ``spans``; both are sorted and without overlaps."""
    for span in spans:
        for r in removed:
            if r["last"] <= span["first"] or r["first"] >= span["last"]:
                continue
            if r["first"] > span["first"]:
                yield span | {"last": r["first"], "stop": r["start"]}
            span = span | {"first": r["last"], "start": r["stop"], "origin": r["stop"]}
        if span["last"] > span["first"]:
            yield span


def _whole(min_words: int):
    """The passages of each text from all its spans, with the places in keeping documents that each takes part in."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, version, spans in zip(*(c.to_pylist() for c in batch.columns)):
                removed = _joined([s for s in spans if s["removed"]])
                kept = _without(_joined([s for s in spans if not s["removed"]]), removed)
                whole = sorted([*removed, *(k for k in kept if k["last"] - k["first"] >= min_words)], key=lambda s: s["first"])
                places, firsts = [set() for _ in whole], [s["first"] for s in whole]
                for s in spans:
                    for n in range(max(0, bisect_right(firsts, s["first"]) - 1), bisect_left(firsts, s["last"])):
                        if whole[n]["last"] > s["first"]:
                            places[n].add((s["kept_in"], s["origin"]))
                for s, met in zip(whole, places):
                    met = [{"doc": d, "at": o} for d, o in sorted(met)]
                    rows.append((doc, version, s["start"], s["stop"], s["last"] - s["first"], s["kept_in"], s["removed"], met))
            columns = list(zip(*rows)) or [()] * 8
            place = pa.list_(pa.struct([("doc", pa.int64()), ("at", pa.int64())]))
            kinds = [*[pa.int64()] * 6, pa.bool_(), place]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], [
                "doc_id", "version", "start", "stop", "n_words", "kept_in", "removed", "places"])
    return run


def _copies(documents: DataFrame, min_words: int) -> DataFrame:
    """Documents whose whole text a smaller id has too, with that id; ids with several texts are not among them."""
    text = F.col("text").cast("string")
    texts = documents.select(
        F.col("doc_id").cast("long"), F.xxhash64(text).alias("version"), F.hash(text).alias("check"),
        F.octet_length(text).cast("long").alias("size"), F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).alias("words"))
    single = texts.groupBy("doc_id").agg(
        F.min("version").alias("version"), F.max("version").alias("other"), F.min("check").alias("check"),
        F.max("size").alias("size"), F.max("words").cast("long").alias("words"))
    single = single.where((F.col("version") == F.col("other")) & (F.col("words") >= min_words)).drop("other")
    same = ["version", "check", "size"]
    # Stored, so that the join can split a text that very many documents have.
    groups = single.groupBy(same).agg(F.min("doc_id").alias("kept_in"), F.max("doc_id").alias("last")).where(
        "last > kept_in").drop("last").checkpoint()
    return single.join(groups, same).where("doc_id > kept_in").checkpoint()


def _found(documents: DataFrame, similarity: float, min_words: int) -> DataFrame:
    """The passages with ``version``, a hash that tells texts of the same id apart."""
    shared_folder(documents.sparkSession)
    gram = max(1, min(GRAM, min_words))
    spread = max(1, min(SPREAD, min_words - gram + 1))
    documents = documents.where("doc_id is not null")
    copies = _copies(documents, min_words)
    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    firsts = rows.mapInArrow(_anchors(gram, spread, True), "key long, doc_id long, place long, last long")
    # Stored, so that the join can split a paragraph that very many documents have.
    shared = (firsts.repartition("key").sortWithinPartitions("key", "doc_id", "place")
              .mapInArrow(_by_first_column(_shared), "key long, kept_in long, origin long").checkpoint())
    every = rows.mapInArrow(_anchors(gram, spread, False), "key long, doc_id long, place long")
    sides = [(F.col("place").bitwiseAND(s) != 0) & (F.col("place").bitwiseXOR(F.col("origin")).bitwiseAND(s) == 0)
             for s in (0xFF00, 0xFF)]
    met = every.join(shared, "key").where((F.col("doc_id") > F.col("kept_in")) & (sides[0] | sides[1]))
    met = met.select("doc_id", "kept_in", F.shiftright("place", 16).alias("place"), F.shiftright("origin", 16).alias("origin"))
    met = met.join(copies, "doc_id", "left_anti").repartition("doc_id").sortWithinPartitions("doc_id").mapInArrow(
        _stretches(gram, spread), STRETCH).checkpoint()
    wanted = met.select(F.col("doc_id").alias("id"), "low", "high").union(met.select("kept_in", "k_low", "k_high")).distinct()
    wanted = wanted.groupBy("id").agg(F.collect_list(F.struct("low", "high")).alias("wanted"))
    texts = rows.join(wanted, rows["doc_id"] == wanted["id"]).select("id", F.xxhash64("text").alias("version"), "text", "wanted")
    slices = texts.mapInArrow(
        _slices, "id long, low int, high int, version long, at long, words binary").checkpoint()
    keeper = slices.toDF("kept_in", "k_low", "k_high", "k_version", "k_at", "k_words")
    pairs = met.join(keeper, ["kept_in", "k_low", "k_high"]).join(
        slices.withColumnRenamed("id", "doc_id"), ["doc_id", "low", "high"])
    spans = pairs.select("doc_id", "low", "version", "at", "words", "kept_in", "k_low", "k_version", "k_at", "k_words",
                         "seeds").mapInArrow(_compare(similarity, min_words), SPAN)
    zero = F.lit(0).cast("long")
    whole = [copies["version"], F.lit(True), zero, copies["words"], zero, copies["size"], copies["kept_in"], zero]
    spans = spans.union(copies.select("doc_id", *whole)).union(copies.select("kept_in", whole[0], F.lit(False), *whole[2:]))
    spans = spans.distinct().groupBy("doc_id", "version").agg(F.collect_list(F.struct(
        "removed", "first", "last", "start", "stop", "kept_in", "origin")).alias("spans"))
    return spans.mapInArrow(_whole(min_words), "doc_id long, version long, start long, stop long, n_words long, "
                                               "kept_in long, removed boolean, places array<struct<doc: long, at: long>>")


def repeated_passages(documents: DataFrame, similarity: float = SIMILARITY, min_words: int = MIN_WORDS) -> DataFrame:
    """Every passage of at least ``min_words`` words that other documents hold too, alike or nearly.

    One row per passage of a document: ``doc_id``, ``start`` and ``stop``
    (bytes of the UTF-8 text), ``n_words``, ``class_id`` (equal for passages
    that chains of shared text connect), ``kept_in`` (smallest doc_id that
    holds any of it) and ``removed`` (false in the document that keeps it).
    Words are compared with A-Z in lower case.  A document whose whole text a
    smaller id has is one passage.  Null, empty and blank texts have no
    passages; repetition within one document does not count; rows with a null
    doc_id are left out.  If an id occurs twice, its rows count as one
    document.  A passage is missed if each of its paragraphs also stands in a
    document of smaller id that does not hold the passage.
    """
    found = _found(documents, similarity, min_words).withColumn(
        "places", F.transform("places", lambda p: F.xxhash64(p["doc"], p["at"]))).withColumn(
        "place", F.col("places")[0]).checkpoint()
    links = found.where(F.size("places") > 1).select("place", F.explode("places").alias("other"))
    classes = connected_components(links).distinct().checkpoint()
    return found.join(classes, found["place"] == classes["node"], "left").select(
        "doc_id", "start", "stop", "n_words", F.coalesce("component", "place").alias("class_id"), "kept_in", "removed")


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for text, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
            if spans:
                data, parts, at = text.encode("utf-8", "replace"), [], 0
                for span in sorted(spans, key=lambda s: s["start"]):
                    parts.append(data[at:max(at, span["start"])])
                    at = max(at, span["stop"])
                text = b"".join([*parts, data[at:]]).decode("utf-8", "replace")
            texts.append(text)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["row", "text"])


def without_repeats(documents: DataFrame, similarity: float = SIMILARITY, min_words: int = MIN_WORDS) -> DataFrame:
    """``documents`` with every repeated passage cut out of all texts but one; columns and rows stay."""
    removed = _found(documents, similarity, min_words).where("removed")
    spans = removed.groupBy(F.col("doc_id").alias("_id"), F.col("version").alias("_version")).agg(
        F.collect_list(F.struct("start", "stop")).alias("_spans"))
    text = documents["text"].cast("string")
    joined = documents.join(
        spans, (documents["doc_id"] == spans["_id"]) & (F.xxhash64(text) == spans["_version"]), "left")
    row = F.struct(*[documents[c] for c in documents.columns]).alias("row")
    kind = documents.schema.simpleString()
    cut = joined.select(row, text.alias("text"), spans["_spans"]).mapInArrow(_cut, f"row {kind}, text string")
    return cut.select(*[F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in documents.columns])
