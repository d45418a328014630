"""Sums that do not depend on the order of their terms, with explicit missing-value rules.

Adding doubles in another order can change the last digits, so two equal
totals may rank apart, and a rerun may break a tie another way.  All sums here
add whole numbers instead (:func:`exact_sum`).

Spark's ``sum`` skips nulls.  The analysis needs two other behaviours:

* a *strict* sum is null as soon as one term is null, so a single missing
  weight voids a total instead of silently shrinking it;
* a *lenient* sum skips nulls but is 0, not null, over no values.

A strict sum can also be computed in two stages: partial states of
(sum, non-null count, row count) are combined by ``sum_of_parts``.  That lets
a fact table be pre-aggregated on fine keys before a join and re-aggregated on
coarser keys afterwards without losing the missing-value rule.
"""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

# Fractions are cut after 60 binary places and added in three pieces of 20, so that
# a sum of whole numbers has room for eight million million terms.
PLACES = 60
PIECE = 20
PIECE_MASK = (1 << PIECE) - 1
LARGEST = float(1 << 50)


def exact_sum(value: Column | str, over: WindowSpec | None = None) -> Column:
    """Sum of doubles, ignoring nulls, that is the same for every order and partitioning of the terms.

    Each term is split into its whole part and pieces of its fraction.  Their
    sums are exact, and are put together into one double at the end.  What lies
    below 2**-60 in a term is cut off.  Terms of 2**50 and more either way,
    infinite and undefined ones are added as they are.
    """
    value = (F.col(value) if isinstance(value, str) else value).cast("double")

    def total(term: Column) -> Column:
        return F.sum(term) if over is None else F.sum(term).over(over)

    common = F.abs(value) < LARGEST
    whole = F.floor(F.when(common, value))
    fraction = F.floor((F.when(common, value) - whole) * float(1 << PLACES))
    carry, low = F.lit(0), F.lit(0)
    for shift in range(0, PLACES, PIECE):
        piece = total(F.shiftright(fraction, shift).bitwiseAND(F.lit(PIECE_MASK))) + carry
        low = low + F.shiftleft(piece.bitwiseAND(F.lit(PIECE_MASK)), shift)
        carry = F.shiftright(piece, PIECE)
    exact = (total(whole) + carry).cast("double") + low.cast("double") / float(1 << PLACES)
    others = total(F.when(~common, value))
    return F.when(others.isNull(), exact).otherwise(F.coalesce(exact, F.lit(0.0)) + others)


def strict_sum(value: Column | str) -> Column:
    """Sum that is null when any term is null (and null over no rows)."""
    value = F.col(value) if isinstance(value, str) else value
    return F.when(F.count(value) == F.count(F.lit(1)), exact_sum(value))


def lenient_sum(value: Column | str) -> Column:
    """Sum ignoring nulls; 0.0 when there is nothing to add."""
    value = F.col(value) if isinstance(value, str) else value
    return F.coalesce(exact_sum(value), F.lit(0.0))


def strict_sum_parts(value: Column | str, prefix: str = "_w") -> list[Column]:
    """Partial state of a strict sum: total, non-null count and row count."""
    value = F.col(value) if isinstance(value, str) else value
    return [
        exact_sum(value).alias(f"{prefix}_sum"),
        F.count(value).alias(f"{prefix}_filled"),
        F.count(F.lit(1)).alias(f"{prefix}_rows"),
    ]


def sum_of_parts(prefix: str = "_w") -> Column:
    """Combine partial states from ``strict_sum_parts`` into a strict sum."""
    return F.when(
        F.sum(f"{prefix}_filled") == F.sum(f"{prefix}_rows"), exact_sum(f"{prefix}_sum")
    )
