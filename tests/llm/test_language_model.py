"""Language model scores against exact counts in plain Python."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from catchflow.llm import language_model


def _tokens(text: str | None) -> list[str]:
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    return [*[w for w in lower.translate(str.maketrans("\t\n\v\f\r", "     ")).split(" ") if w], ""]


@pytest.fixture(scope="module")
def texts():
    """Sentences in which each word mostly decides the next, made up for the test."""
    draw = random.Random(3)
    words = ["".join(draw.choices("abcdeÉß", k=draw.randint(1, 6))) for _ in range(300)]
    follow = {w: draw.sample(words, 3) for w in words}
    found = []
    for _ in range(600):
        own = [draw.choice(words)]
        while len(own) < draw.randint(2, 60):
            own.append(draw.choice(follow[own[-1]]))
        found.append(draw.choice((" ", "\n", "  ")).join(own))
    return [*found, "Only HERE", None, "", " \t ", "word " * 20_000]


@pytest.fixture(scope="module")
def frame(spark, texts):
    rows = [*enumerate(texts), (None, texts[0]), (5, texts[1]), (5, texts[1])]
    return spark.createDataFrame([(i, t, 7, "x") for i, t in rows], "doc_id long, text string, levels int, row string").cache()


def test_single_word_scores_are_exact(frame, texts, monkeypatch):
    monkeypatch.setattr(language_model, "FREQUENT", 100)
    monkeypatch.setattr(language_model, "SLICE_BYTES", 150_000)
    monkeypatch.setattr(language_model, "HELD", 400)
    model = language_model.learn(frame.where("doc_id % 3 > 0"))
    counts = Counter(w for r in frame.where("doc_id % 3 > 0").collect() for w in _tokens(r.text))
    assert len(counts) > 200
    got = language_model.score_texts(frame, model).collect()
    assert len(got) == frame.count()
    by_id = {r.doc_id: r for r in got}
    for i, text in enumerate(texts):
        own, row = _tokens(text), by_id[i] if i != 5 else None
        if row:
            assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own), sum(w in counts for w in own), counts.total())
            base = sum(math.log10((counts[w] + 1) / (counts.total() + len(counts) + 1)) for w in own)
            assert math.isclose(row.base_score, base, rel_tol=1e-9)
            assert row.score <= 0


def test_equal_words_are_hashed_once(monkeypatch):
    hashed, plain = [], language_model.word_hashes
    monkeypatch.setattr(language_model, "word_hashes", lambda words: hashed.extend(words) or plain(words))
    texts = pa.array(["one two one", "Two one", None] * 50)
    for piece in language_model.pieces(texts):
        language_model.ngram_keys(piece, 2)
    assert sorted(hashed) == [b"", b"one", b"two"]


def test_pieces_have_the_tokens_of_each_text(texts):
    for own in ([*texts, "\x0b A\x1cb\u00a0C \u0130\n"], [None], []):
        found = [piece.words[n] for piece in language_model.pieces(pa.array(own, pa.string())) for n in piece.numbers]
        assert found == [t for text in own for t in language_model.tokens(text)]


@pytest.mark.parametrize("order", [1, 2, 3])
def test_filter_gives_back_the_counts(frame, texts, order):
    model = language_model.learn(frame.where("doc_id % 2 = 0"), order)
    counts = Counter()
    for r in frame.where("doc_id % 2 = 0").collect():
        own = ["", *_tokens(r.text)]
        counts.update(tuple(own[i - order + 1:i + 1]) for i in range(max(order - 1, 1), len(own)))
    right = seen = 0
    rows = language_model.with_levels(frame.select("doc_id", "text"), model).where("doc_id < 200 and doc_id != 5").collect()
    for r in rows:
        levels = np.frombuffer(r.levels, np.uint8).reshape(order, -1)[-1]
        own = ["", *_tokens(r.text)]
        for i in range(max(order - 1, 1), len(own)):
            count, low = counts[tuple(own[i - order + 1:i + 1])], language_model.BASE ** (float(levels[i]) - 1)
            assert count < low * language_model.BASE or count == 0
            right += count >= low if count else levels[i] == 0
            seen += 1
    assert right > 0.93 * seen


def test_word_order_counts_on_unseen_texts(frame, texts):
    learned = frame.where("doc_id % 4 != 1 and doc_id < 600")
    pairs = language_model.score_texts(frame.where("doc_id % 4 = 1 and doc_id < 600"), language_model.learn(learned)).collect()
    assert sum(r.score for r in pairs) > 0.7 * sum(r.base_score for r in pairs)


def test_nothing_to_learn_from_and_nothing_to_score(frame):
    empty = language_model.learn(frame.limit(0))
    got = language_model.score_texts(frame, empty).collect()
    assert len(got) == frame.count() and all((r.n_known, r.train_tokens, r.base_score) == (0, 0, 0) for r in got)
    assert language_model.score_texts(frame.limit(0), empty).count() == 0
