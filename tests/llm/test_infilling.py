"""Fill-in-the-middle examples against a plain tokenisation of each text."""

from __future__ import annotations

import hashlib
import random
import re

from pyspark.sql import functions as F

from catchflow.llm import infilling


def _example(doc_id, text: str) -> tuple:
    """What the operator should return, from all tokens of the text."""
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    low, high = sorted(x % (len(units) + 1) for x in h[:2])
    if not text or h[2] % 100 >= 90 or any(mark in text for mark in ("<P>", "<S>", "<M>")):
        return len(units), "plain", None, None, text
    prefix, middle, suffix = "".join(units[:low]), "".join(units[low:high]), "".join(units[high:])
    if h[3] % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_examples_equal_a_plain_tokenisation(spark):
    draw = random.Random(8)
    # Texts made up for the test, with shared passages, odd letters and runs without any break.
    shared = "".join(draw.choices("abcdefgh XYZ.,é中😀\n", k=3000))
    texts = ["".join(draw.choices("abc deZ.\n0é😀", k=draw.randint(0, 900))) for _ in range(150)]
    texts += [f"{draw.randint(0, 10 ** draw.randint(1, 90))}{shared[draw.randint(0, 300):]}" for _ in range(100)]
    texts += ["", None, "a" * 70_000, "ab" * 9000 + " c", " " * 5000, "x <P> y", "tail <", "<S", "<M>", "<P", "S>P>", "\r\n\0", "word"]
    rows = [*enumerate(texts), (None, "no id, some words"), (3, "again the same id"), (3, "again the same id")]
    frame = spark.createDataFrame([(i, t, 1, "psm") for i, t in rows], "doc_id long, text string, n int, form string")
    got = infilling.fill_in_middle(frame).withColumn("restored", infilling.restored(F.col("output"), F.col("form"))).collect()
    want = [(i, *_example(i, t or ""), t or "") for i, t in rows]
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)
    assert {r.form for r in got} == {"plain", "psm", "spm"}
    assert infilling.fill_in_middle(frame.limit(0)).count() == 0


def test_shared_passages_give_shared_chunks():
    draw = random.Random(9)
    passage = "".join(draw.choices("abcdefghijk ", k=5000))
    found = []
    for start in ("", "some words before it "):
        text, last, chunks = start + passage, 0, set()
        for end in infilling.chunk_ends(text):
            chunks.add(text[last:end])
            last = end
        assert last == len(text)
        found.append(chunks)
    assert len(found[0] & found[1]) > 0.7 * len(found[0])


def test_chunks_do_not_depend_on_how_much_is_hashed_at_a_time(monkeypatch):
    text = "".join(random.Random(10).choices("abcdefghijk ", k=5000))
    whole = infilling.chunk_ends(text)
    monkeypatch.setattr(infilling, "PIECE", 100)
    assert infilling.chunk_ends(text) == whole
