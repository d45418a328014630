"""Tokenizer, vector search and URL filter against a reference library or brute force."""

from __future__ import annotations

import array
import os
import random

import numpy as np
import pytest
import tokenizers
from pyspark.sql import functions as F

from catchflow.llm import bpe, nearest, urls


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_tokens_equal_those_of_the_library(spark, vocabulary):
    draw = random.Random(2)
    alphabets = ["abcdefghijklmnopqrstuvwxyz", "aeinotrs", "ΣσςİıßÀÉéñ中文字😀́", "0123 \t\n", "'s 't ?!--#"]
    texts = ["".join(draw.choice(draw.choice(alphabets)) for _ in range(draw.randint(0, 50))) for _ in range(500)]
    texts += ["ha" * 3000, "".join(draw.choices("thingers", k=9000)), "x<|endoftext|>y", "", None]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    library = tokenizers.Tokenizer.from_file(vocabulary)
    for row in bpe.with_tokens(rows, vocabulary).collect():
        want = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert array.array("I", bytes(row.tokens)).tolist() == want
        assert row.decoded == library.decode(want, skip_special_tokens=False)


def test_top_matches_equal_brute_force(spark):
    draw = random.Random(4)
    rows = [(i, [draw.choice((-0.5, 0.0, 0.25, 0.7)) for _ in range(4)]) for i in range(300)]
    odd = [(1000, None), (1001, [1.0, None, 0.0, 0.0]), (1002, [float("nan")] * 4), (1003, [])]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    whole = {i: [int(1024 * x // 1) for x in v] for i, v in
             ((r.vec_id, r.embedding) for r in frame.where("vec_id < 1000").collect())} | {1003: []}
    got: dict[int, list] = {}
    for r in nearest.top_matches(frame, F.col("vec_id") % 50 == 0, 7).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    for q in range(0, 300, 50):
        scores = [(i, sum(a * b for a, b in zip(whole[q], v))) for i, v in whole.items() if i != q]
        assert got[q] == sorted(scores, key=lambda s: (-s[1], s[0]))[:7]
    assert nearest.top_matches(frame.where("vec_id in (0, 50)"), F.lit(True)).count() == 2
    assert nearest.top_matches(frame.limit(0), F.lit(True)).count() == 0


def test_top_matches_with_trees_that_split(spark, monkeypatch):
    monkeypatch.setattr(nearest, "LEAF_ROWS", 4)
    monkeypatch.setattr(nearest, "SHARD_ROWS", 60)
    draw = random.Random(6)
    whole = {i: [draw.randint(-3000, 3000) for _ in range(5)] for i in range(400)}
    # The column names are some that the search uses itself.
    frame = spark.createDataFrame([(i, [x / 1024 for x in v], i, "x") for i, v in whole.items()],
                                  "vec_id long, embedding array<double>, score long, pack string").coalesce(2)
    got: dict[int, list] = {}
    for r in nearest.top_matches(frame, F.col("vec_id") % 40 == 0, 9).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    for q in range(0, 400, 40):
        scores = [(i, sum(a * b for a, b in zip(whole[q], v))) for i, v in whole.items() if i != q]
        assert got[q] == sorted(scores, key=lambda s: (-s[1], s[0]))[:9]


def test_empty_vectors_take_part(spark):
    frame = spark.createDataFrame([(1, []), (2, []), (3, [-1.0])], "vec_id long, embedding array<float>")
    got = {(r.query_id, r.vec_id): r.score for r in nearest.top_matches(frame, F.lit(True)).collect()}
    assert got == dict.fromkeys([(1, 2), (1, 3), (2, 1), (2, 3), (3, 1), (3, 2)], 0)


def test_urls_by_rule_and_exact_list(spark):
    # Invented addresses.
    hosts = [f"h{i}.net" for i in range(3000)]
    pages = [(i, f"http://{h.upper()}/x?y") for i, h in enumerate(hosts)]
    pages += [(9001, None), (9002, "no scheme"), (9003, "http://a.example.org/es/1#t"), (9004, "https://b.org"),
              (9005, "http://example.org/en/12"), (9006, "http://badexample.org/es/"), (9007, "http://h1.com/de/")]
    listed = spark.createDataFrame([(h,) for h in hosts[::7]] + [(None,)], "host string")
    got = {r.page_id: r for r in urls.judge_urls(spark.createDataFrame(pages, "page_id int, url string"), listed).collect()}
    assert [i for i in range(3000) if got[i].verdict == "block"] == list(range(0, 3000, 7))
    assert (got[9001].host, got[9001].path, got[9002].host) == ("", "", "")
    assert [(got[i].rule, got[i].verdict) for i in range(9003, 9008)] == [
        ("example.org/es/", "block"), (None, "allow"), ("example.org/en/1", "block"), ("org/", "allow"), ("com/de/", "block")]


def test_long_host_lists_are_filtered_in_parts_and_slices(spark, monkeypatch):
    monkeypatch.setattr(urls, "PART_HOSTS", 300)
    monkeypatch.setattr(urls, "SLICE_BYTES", 500)
    # Invented addresses; repeated rows, and columns named like the operator's own.
    pages = spark.range(4000).selectExpr("id page_id", "concat('http://h', id % 3000, '.net') url", "1 part", "2 key", "3 host")
    listed = spark.range(0, 9000, 3).selectExpr("concat('h', id, '.net') host", "0 listed")
    got = urls.judge_urls(pages.union(pages.limit(5)), listed)
    assert got.count() == 4005
    assert got.where("(verdict = 'block') != (page_id % 3000 % 3 = 0)").count() == 0
    assert urls.judge_urls(pages, listed.limit(0)).where("verdict = 'allow'").count() == 4000
    assert urls.judge_urls(pages.limit(0), listed).count() == urls.judge_urls(pages.limit(0), listed.limit(0)).count() == 0


def test_keys_that_share_a_hash_are_told_apart():
    keys = np.array([[a, b] for a in range(40) for b in range(40)], np.uint64)
    listed = keys.sum(1) % 3 == 0
    levels = urls.cascade(keys[listed], keys[~listed])
    assert (urls.contains(levels, keys) == listed).all() and len(levels) > 1
