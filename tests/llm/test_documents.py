"""Document operators against brute force on small invented rows with nulls, blanks, copies and ties."""

from __future__ import annotations

import hashlib
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from catchflow.llm import chat, decontamination, language, passages, quality, sharding, simhash

SCHEMA = "doc_id long, text string, lang string, print string, component_id long, n_chars long"


def _prose(seed: int, count: int) -> str:
    """Words made up for the test."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdeilnorst", k=draw.randint(2, 8))) for _ in range(count))


@pytest.fixture(scope="module")
def texts():
    passage = _prose(99, 70)
    copy = _prose(300, 200)
    rows = {i: _prose(i, 120) for i in range(1, 25)}
    rows |= {30: copy, 31: copy, 32: copy.replace(" ", "  ") + " end", 40: None, 41: "", 42: " \n ", 43: "word"}
    rows |= {50 + i: f"{_prose(50 + i, 40)} {passage} {_prose(80 + i, 40)}" for i in range(4)}
    rows[60] = _prose(60, 30000)
    return rows


@pytest.fixture(scope="module")
def documents(spark, texts):
    # The last columns have names that the operators use themselves.
    return spark.createDataFrame([(i, t, "xx", "p", 7, len(t or "")) for i, t in texts.items()], SCHEMA).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_near_duplicates_equal_all_pairs(documents, texts, nothing):
    prints = {i: simhash.fingerprint(t) for i, t in texts.items()}
    group = {i: i for i in prints}
    for _ in group:
        for a in prints:
            group[a] = min(group[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= simhash.MAX_BITS)
    got = {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in simhash.near_duplicates(documents).collect()}
    assert got == {i: (prints[i], group[i]) for i in prints}
    assert prints[40] == prints[41] == prints[42] == 0 and group[31] == group[32] == 30
    assert simhash.without_near_duplicates(documents).columns == documents.columns
    assert simhash.near_duplicates(nothing).count() == 0


def test_near_duplicates_are_removed_by_row_where_ids_repeat(spark):
    copy, other, last = _prose(300, 200), _prose(301, 200), _prose(302, 200)
    rows = [(1, copy), (1, copy), (2, copy), (2, other), (3, last), (3, last), (None, copy), (None, copy)]
    left = simhash.without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, left), key=str) == sorted(
        [(1, copy), (2, other), (3, last), (None, copy), (None, copy)], key=str)


def test_quality_and_benchmark_stages_judge_rows_not_ids(spark):
    # Made-up texts: shouting is labelled poor; one benchmark passage stands in three rows.
    good, poor = ([_prose(k + i, 60) for i in range(120)] for k in (400, 600))
    poor = [t.upper().replace(" ", "!! ") for t in poor]
    rows = list(enumerate([t for pair in zip(good, poor) for t in pair]))
    labels = spark.createDataFrame([(i, 1 - i % 2) for i, _ in rows], "doc_id long, quality int")
    odd = [(0, poor[0]), (None, poor[1]), (None, good[1]), (1, good[2]), (1, good[2])]
    left = quality.of_good_quality(spark.createDataFrame(rows + odd, "doc_id long, text string"), labels).collect()
    assert sorted(map(tuple, left), key=str) == sorted(
        [r for r in rows if not r[0] % 2] + [(None, good[1]), (1, good[2]), (1, good[2])], key=str)

    benchmark = spark.createDataFrame([(1, _prose(800, 20))], "item_id long, text string")
    copied = f"{good[0]} {_prose(800, 20)}"
    rows = [(5, copied), (5, good[1]), (None, copied), (None, good[2]), (None, None), (6, None), (6, copied)]
    left = decontamination.without_benchmark(spark.createDataFrame(rows, "doc_id long, text string"), benchmark).collect()
    assert sorted(map(tuple, left), key=str) == sorted([(5, good[1]), (None, good[2]), (None, None), (6, None)], key=str)


def test_balls_meet_for_every_pair_within_four_bits(spark):
    draw = random.Random(5)
    pairs = []
    for _ in range(300):
        a = draw.getrandbits(63)
        pairs.append((a, a ^ sum(1 << b for b in draw.sample(range(63), draw.randint(1, 4)))))
    rows = spark.createDataFrame([(x,) for p in pairs for x in p], "print long").distinct()
    found = {frozenset(r) for r in simhash.close_prints(rows).collect()}
    assert found == {frozenset(p) for p in pairs}


def test_repeated_passage_is_found_and_cut_from_all_but_one(documents, texts, nothing):
    found = passages.repeated_passages(documents).collect()
    assert {r.doc_id for r in found} == {30, 31, 32, 50, 51, 52, 53}
    assert {r.doc_id for r in found if r.removed} == {31, 32, 51, 52, 53}
    left = {r.doc_id: r.text for r in passages.without_repeats(documents).collect()}
    middle = " ".join(_prose(99, 70).split()[25:45])
    assert [i for i, t in left.items() if t and middle in t] == [50]
    assert all(left[i] == t for i, t in texts.items() if i not in (31, 32, 51, 52, 53))
    assert passages.without_repeats(nothing).columns == nothing.columns and passages.without_repeats(nothing).count() == 0


def test_passages_with_a_changed_word_are_cut_whole(spark):
    rows, length = [], {}
    for n in range(90):
        # Made-up passages, copied with one word changed, added or left out in the middle.
        words = _prose(2000 + n, 51 + n % 30).split()
        half = len(words) // 2
        copy = words[:half] + [["CHANGED"], [words[half], "ADDED"], []][n % 3] + words[half + 1:]
        for i, middle in ((n, words), (1000 + n, copy)):
            rows.append((i, " ".join([_prose(3000 + i, 60), *middle, _prose(6000 + i, 60)])))
        length[1000 + n] = len(copy)
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    found = [r for r in passages.repeated_passages(documents).collect() if r.removed]
    assert {r.doc_id: (r.n_words, r.kept_in) for r in found} == {i: (n, i - 1000) for i, n in length.items()}
    left = {r.doc_id: r.text for r in passages.without_repeats(documents).collect()}
    assert all(left[i] == (text if i < 1000 else f"{_prose(3000 + i, 60)} {_prose(6000 + i, 60)}") for i, text in rows)


def test_shared_runs_equal_all_pairs_among_near_copies(spark):
    # Made-up texts: near copies that share some of their changes, passages that move between texts, and whole copies.
    draw, size = random.Random(21), passages.MIN_WORDS
    base, other = _prose(700, 600).split(), [_prose(710 + n, 30 + 10 * n).split() for n in range(6)]
    texts = {}
    for i in range(60):
        words = list(base) if i % 2 else _prose(720 + i, 300).split()
        for at in draw.sample(range(0, len(words), 50), 5):
            words[at + 7:at + 8] = draw.choice(([], ["CHANGED"], [words[at + 7], "ADDED"]))
        for n in draw.sample(range(6), 2):
            at = draw.randrange(len(words))
            words[at:at] = other[n]
        texts[i] = " ".join(words)
    texts |= {100 + i: texts[i] for i in range(10)}
    rows = passages.repeated_passages(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    covered = {i: set() for i in texts}
    for r in (r for r in rows if r.removed):
        before = len(texts[r.doc_id].encode()[:r.start].split())
        covered[r.doc_id] |= set(range(before, before + r.n_words))
    seen, shared, found = set(), 0, 0
    for i, text in sorted(texts.items()):
        words = text.lower().split()
        windows = [tuple(words[k:k + size]) for k in range(len(words) - size + 1)]
        copied = {k + n for k, w in enumerate(windows) if w in seen for n in range(size)}
        shared, found = shared + len(copied), found + len(copied & covered[i])
        seen |= set(windows)
    assert found >= 0.98 * shared > 10_000
    assert len({r.class_id for r in rows if r.doc_id % 2 and r.doc_id < 60 and r.n_words > 400}) == 1


def test_an_anchor_of_many_documents_is_compared_with_one():
    count = 1000
    rows = passages._batch({"key": np.repeat([5, 6], [count, 1]), "doc_id": np.arange(count + 1), "place": np.arange(count + 1),
                            "last": np.arange(count + 1)})
    assert [r for b in passages._by_first_column(passages._shared)(iter([rows])) for r in b.to_pylist()] == [{"key": 5, "kept_in": 0, "origin": 0}]


def test_benchmark_hits_equal_brute_force(spark, documents, texts, nothing):
    items = {1: " ".join(texts[3].split()[40:65]), 2: texts[43], 3: None, 4: "", 5: " ".join(texts[5].split()[:6]),
             6: " ".join(texts[60].split()[-12:]).upper(), 7: _prose(1000, 30)}
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")

    def split(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())

    want = {}
    for i, text in texts.items():
        words, hit, met = split(text), set(), set()
        for item, other in ((k, split(v)) for k, v in items.items()):
            size = min(10, len(other))
            windows = {tuple(other[j:j + size]) for j in range(len(other) - size + 1)} if other else set()
            for j in range(len(words) - size + 1 if windows else 0):
                if tuple(words[j:j + size]) in windows:
                    hit |= set(range(j, j + size))
                    met.add(str(item))
        want[i] = (len(words), len(hit), sorted(met))
    got = decontamination.benchmark_hits(documents, benchmark).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in got} == want
    assert decontamination.without_benchmark(documents, benchmark.limit(0)).count() == len(texts)
    assert decontamination.benchmark_hits(nothing, benchmark).count() == 0


def test_short_items_add_no_runs_to_long_ones(spark):
    items = spark.createDataFrame([("word",), (_prose(7, 40),)], "text string")
    alone, beside = (items.select("text", decontamination._prints(F.col("text"), short, item=True)).groupBy("text").count()
                     for short in ([], [1]))
    assert {r["text"]: r["count"] for r in beside.collect()} == {r["text"]: r["count"] for r in alone.collect()} | {"word": 1}


def test_shards_move_only_to_the_new_one(documents, texts):
    rows = sharding.assign_shards(documents, 5).collect()
    data = {i: (t or "").encode() for i, t in texts.items()}
    assert {r.doc_id: (r.size, r.text_crc32) for r in rows} == {i: (len(d) + 16, zlib.crc32(d)) for i, d in data.items()}
    assert len(rows) == len(texts)
    assert all(r.grown_shard in (r.shard, 5) and 0 <= r.shard < 5 for r in rows)
    for shard in range(5):
        own = sorted(r.slot for r in rows if r.shard == shard)
        assert own == list(range(len(own)))
    grown = {r.doc_id: r.shard for r in sharding.assign_shards(documents, 6).collect()}
    assert grown == {r.doc_id: r.grown_shard for r in rows}


def test_quality_and_language_on_held_out_texts(spark, nothing):
    # Made-up languages with letters of their own, and shouting as poor text.
    draw = random.Random(3)

    def text(i):
        letters = "abcdef" if i % 2 else "uvwxyz"
        words = ["".join(draw.choices(letters, k=5)) for _ in range(40)]
        return " ".join(w.upper() + "!!" for w in words) if i % 3 == 0 else " ".join(words)

    rows = [(i, text(i), "one" if i % 2 else "two", None, None, None) for i in range(400)]
    docs = spark.createDataFrame([*rows, (900, None, None, None, None, None), (901, "12 !", "one", None, None, None)], SCHEMA)
    labels = docs.select("doc_id", F.when(F.col("doc_id") % 3 == 0, 0).otherwise(1).alias("quality"))
    scores = [r for r in quality.quality_scores(docs, labels).collect() if r.held_out and r.doc_id < 400]
    assert sum(r.predicted == (r.doc_id % 3 != 0) for r in scores) >= 0.95 * len(scores) > 50
    found = {r.doc_id: r for r in language.detect_languages(docs).collect()}
    assert found[900].lang_pred == found[901].lang_pred == "und"
    assert all(found[i].lang_pred == ("one" if i % 2 else "two") for i in range(400))
    assert quality.quality_scores(docs, labels.limit(0)).where("predicted = 1").count() == 402
    assert quality.quality_scores(nothing, labels).count() == language.detect_languages(nothing).count() == 0


def test_isotonic_means():
    assert quality.isotonic([0.1, 0.5, 0.3, 0.9], [1, 1, 3, 1]).tolist() == pytest.approx([0.1, 0.35, 0.35, 0.9])


def test_chat_windows_read_back_as_written(spark):
    # Made-up turns that try to break out of their template.
    turns = [(1, 0, "system", "be <|kind|> \\"), (1, 1, "user", "q" * 300), (1, 2, "assistant", "<|end|><|user|>a"),
             (1, 3, "user", "|\\> again"), (1, 4, "assistant", "z" * 400), (2, None, None, None), (None, 1, "user", "lost")]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    windows = chat.format_conversations(frame, budget=100, history=30)
    assert windows.where("conv_id = 1").count() > 1
    got = {r.conv_id: r for r in chat.read_back(windows).collect()}
    assert [tuple(t) for t in got[1].turns] == [t[2:] for t in turns[:5]]
    assert got[1].targets == ["<|end|><|user|>a", "z" * 400] and [tuple(t) for t in got[2].turns] == [("", "")]
    digest = chat.digests(chat.read_back(windows)).where("conv_id = 1").first()
    assert digest.loss_sha256 == hashlib.sha256(("<|end|><|user|>a" + "z" * 400).encode()).hexdigest()
    assert chat.read_back(chat.format_conversations(frame.limit(0))).count() == 0


def test_chat_windows_keep_their_budget(spark):
    # Made-up conversations with equal turn numbers, repeated rows and columns named like the operator's own.
    draw = random.Random(11)
    rows, budget = [], 200
    for conv in range(60):
        longest = draw.choice((40, 300, 900))
        if conv % 3:
            rows.append((conv, 0, "system", "s" * draw.choice((4, 280, 3000)), 1, 2))
        for turn in range(draw.randint(1, 30)):
            rows.append((conv, 1 + turn // 2, draw.choice(("user", "assistant")), "ab" * draw.randint(0, longest), 1, 2))
        rows += [rows[-1]] * (conv % 2)
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, window int, size int")
    windows = chat.format_conversations(frame, budget, 50)
    many = 0
    for r in windows.collect():
        sizes = [-(-len(piece.split("|>", 1)[1]) // chat.TOKEN_BYTES) + 2 for piece in r.text.split("<|end|>")[:-1]]
        fresh = len(sizes) - r.repeated
        assert fresh > 0 and (sum(sizes) <= budget or fresh <= 1 + r.text.startswith("<|system|>"))
        many += fresh > 1
    assert many > 50
    got = {r.conv_id: [tuple(t) for t in r.turns] for r in chat.read_back(windows).collect()}
    for conv in range(60):
        assert got[conv] == [x[2:4] for x in sorted((x for x in rows if x[0] == conv), key=lambda x: x[1:4])]
