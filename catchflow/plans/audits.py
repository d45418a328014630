"""Data-quality audits of catch and trade codes, zone labels and standardisation.

They find what the allocation would otherwise hide: labels that resolve to no
single country (their catch counts as foreign), codes that standardisation
cannot name, catch zones that trade never mentions, and importer and fleet
codes that do not line up between the two datasets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catchflow.functions.sums import lenient_sum
from catchflow.operators.lookups import checked_broadcast
from catchflow.operators.relational import anti_join_members

TRADE_ROLES = (
    ("source", "source_country_iso3c"),
    ("exporter", "exporter_iso3c"),
    ("importer", "importer_iso3c"),
)


def trade_role_codes(trade: DataFrame) -> DataFrame:
    """``(role, iso3c)``: distinct codes of each trade role, in one scan."""
    roles = F.array(*[
        F.struct(F.lit(role).alias("role"), F.col(column).alias("iso3c")) for role, column in TRADE_ROLES
    ])
    return trade.select(F.inline(roles)).distinct()


def trade_codes(trade: DataFrame) -> DataFrame:
    """``(iso3c)``: distinct codes of any trade role, null included when present."""
    return trade_role_codes(trade).select("iso3c").distinct()


def code_cardinality(trade: DataFrame, catch: DataFrame) -> DataFrame:
    """Distinct importers in trade and distinct fleets in catch; null counts once."""
    importers = trade.select(F.lit("i").alias("_side"), F.col("importer_iso3c").alias("_code"))
    producers = catch.select(F.lit("p").alias("_side"), F.col("country_iso3_alpha").alias("_code"))
    codes = importers.unionByName(producers).distinct()
    return codes.agg(
        F.count_if(F.col("_side") == "i").alias("n_importers"),
        F.count_if(F.col("_side") == "p").alias("n_producers"),
    )


def code_coverage(trade: DataFrame, catch: DataFrame) -> DataFrame:
    """Importers that never fish (``importer_only``) and fleets that never import.

    Both code sets are tagged and reduced in one aggregation on the code, so
    null is an ordinary value that matches null.
    """
    importers = trade.select(F.col("importer_iso3c").alias("iso3"), F.lit(True).alias("_imp"), F.lit(False).alias("_prod"))
    producers = catch.select(F.col("country_iso3_alpha").alias("iso3"), F.lit(False).alias("_imp"), F.lit(True).alias("_prod"))
    sides = importers.unionByName(producers).groupBy("iso3").agg(
        F.bool_or("_imp").alias("_imp"), F.bool_or("_prod").alias("_prod")
    )
    side = F.when(F.col("_imp") & ~F.col("_prod"), F.lit("importer_only")).when(
        F.col("_prod") & ~F.col("_imp"), F.lit("producer_only")
    )
    return sides.select(side.alias("side"), "iso3").where(F.col("side").isNotNull())


def unresolved_zones(resolved: DataFrame) -> DataFrame:
    """Catch rows whose label resolved to no single country (null labels too)."""
    return resolved.filter(F.col("zone_code").isNull()).select("record_id", "eez")


def missing_standard_code(resolved: DataFrame) -> DataFrame:
    """Catch rows left without a sovereign zone code."""
    return resolved.filter(F.col("zone_iso3").isNull()).select("record_id", "eez", "zone_code")


def missing_standard_name(resolved: DataFrame) -> DataFrame:
    """Catch rows left without a sovereign zone name (unknown codes land here)."""
    return resolved.filter(F.col("zone_name").isNull()).select("record_id", "eez", "zone_iso3")


def catch_outside_trade(resolved: DataFrame, trade: DataFrame) -> DataFrame:
    """Catch rows whose sovereign zone is no source, exporter or importer in trade.

    The trade code set is distinct and small (one row per country code), so it
    is counted and broadcast and catch is not shuffled; a null zone is in it
    exactly when some trade code is null.
    """
    outside = anti_join_members(resolved, checked_broadcast(trade_codes(trade)), "zone_iso3", "iso3c")
    return outside.select("record_id", "eez", "zone_code", "zone_code_name", "zone_iso3", "zone_name")


def zones_outside_trade(outside: DataFrame) -> DataFrame:
    """Distinct zone codes and names, before and after standardising."""
    return outside.select("zone_code", "zone_code_name", "zone_iso3", "zone_name").distinct()


__all__ = [
    "catch_outside_trade",
    "code_cardinality",
    "code_coverage",
    "missing_standard_code",
    "missing_standard_name",
    "trade_codes",
    "trade_role_codes",
    "unresolved_zones",
    "zones_outside_trade",
]


NO_LABEL_PATH = "no_label"


def label_resolution_summary(totals: DataFrame, paths: DataFrame) -> DataFrame:
    """Distinct labels, catch rows and tonnes per way of resolving a zone label.

    ``totals`` is the catch pre-aggregated per (year, fleet, species, label)
    (:func:`catchflow.operators.allocation.label_totals`); ``paths`` is
    :func:`catchflow.operators.countries.zone_label_paths`.  Catch without a
    label counts under ``no_label``.  Tonnes skip missing weights and are 0
    over nothing.  The summary shows how much catch rests on each fallback
    of the matching rule.
    """
    lookup = paths.select(F.col("label").alias("_label"), "path")
    joined = totals.join(lookup, F.col("eez") == F.col("_label"), "left")
    path = F.when(F.col("eez").isNull(), F.lit(NO_LABEL_PATH)).otherwise(F.col("path"))
    return joined.groupBy(path.alias("path")).agg(
        F.count_distinct("eez").alias("n_labels"),
        F.sum("_w_rows").alias("catch_rows"),
        lenient_sum("_w_sum").alias("catch_t"),
    )
