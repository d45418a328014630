"""Lookups derived from the data, broadcast only once their size is known.

A dictionary built from the data (such as one row per distinct zone label, or
one share per year, fleet, species and zone) is usually tiny, but nothing
bounds it in advance.  Joining it to a fact table with a plain shuffle join
moves every fact row across the network; a broadcast join moves none, but is
only safe for a table of known size.  :func:`sized_lookup` stores the lookup
in the shared checkpoint folder (which also cuts its lineage, so it is
computed once and survives the loss of an executor), counts its rows, and
records whether the count is within the broadcast limit.

:func:`join_lookup` then joins a fact table to it: by broadcast when it fits,
otherwise by an ordinary shuffle join, whose oversized partitions adaptive
execution splits by their measured size.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catchflow.session import shared_folder

# Rows above which a derived lookup is joined by shuffle instead of broadcast.
BROADCAST_ROW_LIMIT = 1_000_000


@dataclass(frozen=True)
class SizedLookup:
    """A stored lookup table with its row count and broadcast limit."""

    table: DataFrame
    rows: int
    max_rows: int

    @property
    def fits(self) -> bool:
        return self.rows <= self.max_rows


def sized_lookup(lookup: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> SizedLookup:
    """``lookup`` stored once in the shared folder, with its row count."""
    shared_folder(lookup.sparkSession)
    stored = lookup.checkpoint(eager=True)
    return SizedLookup(stored, stored.count(), max_rows)


def checked_broadcast(lookup: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``lookup`` materialised once, hinted for broadcast when it has at most ``max_rows`` rows."""
    sized = sized_lookup(lookup, max_rows)
    return F.broadcast(sized.table) if sized.fits else sized.table


def spread(fact: DataFrame) -> DataFrame:
    """``fact`` over at least as many partitions as the cluster runs tasks at once.

    A broadcast join runs in the partitions of its fact side.  An extract
    stored as a few large row groups scans in a few tasks, which would then
    do the whole join alone; such input is first spread round-robin.  Input
    already split finer than the cluster's parallelism, as any large table
    is, passes unchanged and is not shuffled.  Meant for scanned record-level
    input: counting the partitions of a plan with shuffles would run them.
    """
    parallelism = fact.sparkSession.sparkContext.defaultParallelism
    if fact.rdd.getNumPartitions() < parallelism:
        return fact.repartition(parallelism)
    return fact


def join_lookup(fact: DataFrame, lookup: SizedLookup, condition: Callable[[DataFrame], Column],
                how: str, spread_fact: bool = False) -> DataFrame:
    """Join ``fact`` to a sized lookup: broadcast when it fits, by shuffle otherwise.

    ``condition`` builds the join condition from the lookup table.  With
    ``spread_fact`` a scanned fact side is first spread (:func:`spread`) when
    the lookup is broadcast; a shuffle spreads it anyway.
    """
    table = F.broadcast(lookup.table) if lookup.fits else lookup.table
    probe = spread(fact) if lookup.fits and spread_fact else fact
    return probe.join(table, condition(lookup.table), how)
