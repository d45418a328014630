"""Sums that must not depend on the order of their terms."""

from __future__ import annotations

import math
import random
from fractions import Fraction

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from catchflow.functions.sums import exact_sum, lenient_sum, strict_sum


def _one_by_one(spark, terms: list[float]):
    """Rows of one value each, added in the given order."""
    return spark.createDataFrame([(x,) for x in terms], "x double").coalesce(1)


@pytest.mark.parametrize("spread", [0, 12, 30])
def test_sums_are_right_and_order_free(spark, spread):
    draw = random.Random(spread)
    terms = [draw.choice((-1, 1, 1)) * draw.random() * 2.0 ** draw.randint(-spread, spread) for _ in range(500)]
    found = set()
    for _ in range(3):
        draw.shuffle(terms)
        found.add(_one_by_one(spark, terms).agg(exact_sum("x")).first()[0])
    assert len(found) == 1
    assert math.isclose(found.pop(), float(sum(map(Fraction, terms))), rel_tol=1e-15, abs_tol=1e-15)


def test_equal_totals_of_different_terms_are_equal(spark):
    assert _one_by_one(spark, [0.75, 0.75, -0.25]).agg(exact_sum("x")).first()[0] == 1.25
    assert _one_by_one(spark, [1.25]).agg(exact_sum("x")).first()[0] == 1.25


def test_missing_large_and_undefined_terms(spark):
    def of(*terms):
        return tuple(_one_by_one(spark, list(terms)).agg(exact_sum("x"), strict_sum("x"), lenient_sum("x")).first())

    assert of(None, 1.5) == (1.5, None, 1.5)
    assert of(None) == (None, None, 0.0)
    assert of(2.0 ** 60, 1.5) == (2.0 ** 60 + 1.5,) * 3
    assert of(1e300) == (1e300,) * 3
    assert of(float("inf"), 1.0) == (float("inf"),) * 3
    assert all(map(math.isnan, of(float("nan"), 1.0)))


def test_sums_over_a_window(spark):
    rows = spark.createDataFrame([("a", 0.1), ("a", 0.2), ("a", 0.3), ("b", None)], "k string, x double")
    got = rows.select("k", exact_sum("x", Window.partitionBy("k")).alias("t")).distinct().collect()
    assert {r.k: r.t for r in got} == {"a": rows.agg(exact_sum("x")).first()[0], "b": None}
