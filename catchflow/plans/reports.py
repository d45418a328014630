"""Rankings, series and flow reports.

Catch reports take clean production; trade reports take allocated trade;
fishmeal reports take fishmeal flows.  Parameters default to the values the
analysis uses (2019, China and Spain, the 1, 5 and 15 million tonne cut-offs,
a watch list of countries of interest).

Every ranking and window here runs over an aggregate, whose size follows the
number of countries, species and years rather than the number of records.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from catchflow.functions.sums import exact_sum, lenient_sum, strict_sum, strict_sum_parts
from catchflow.functions.tags import tag_domestic_foreign
from catchflow.operators.allocation import group_keys, weighed_by_share
from catchflow.operators.flows import faceted_series, flow_edges
from catchflow.operators.lookups import SizedLookup
from catchflow.operators.relational import first_n_per_group, semi_join_members, top_k_with_ties

TONNES_PER_MT = 1_000_000.0
ANALYSIS_YEAR = 2019
FOCUS_FLAGS = ("CHN", "ESP")
# Countries of interest reported beside the top ten, as the analysis codes them.
WATCHLIST = ("BEL", "BRA", "CAN", "CHL", "MEX", "PHL", "PER", "GBR", "USA", "ESP", "MYS", "GHA", "SEN")
# Fleet and species pairs whose flows the analysis follows.
FLEET_SPECIES = (("CHN", "illex argentinus"), ("ESP", "prionace glauca"))
ZONE_SPECIES = ("PER", "dosidicus gigas")
ZONE_SPECIES_PERIOD = ("MDG", "katsuwonus pelamis", 2015, 2019)


def _foreign(clean: DataFrame) -> DataFrame:
    return clean.filter(F.col("dwf") == "foreign")


# --------------------------------------------------------------------------
# Catch reports (clean production)
# --------------------------------------------------------------------------

def landings_by_year(clean: DataFrame) -> DataFrame:
    """Million tonnes per year, domestic against foreign; strict sums."""
    return clean.groupBy("year", "dwf").agg(
        (strict_sum("live_weight_t") / TONNES_PER_MT).alias("live_weight_mt")
    )


def landings_by_flag_year(clean: DataFrame) -> DataFrame:
    """Million tonnes per year, fleet and domestic/foreign; strict sums."""
    return clean.groupBy("year", "prod_iso3", "dwf").agg(
        (strict_sum("live_weight_t") / TONNES_PER_MT).alias("live_weight_mt")
    )


def _mean_foreign_by(clean: DataFrame, key: str, min_total: float) -> DataFrame:
    # One small aggregate per (year, key) carries both the foreign totals and
    # the years present; the divisor counts the distinct years of the whole
    # table (domestic rows and a null year included) over that aggregate.
    foreign = F.col("dwf") == "foreign"
    foreign_w = F.when(foreign, F.col("live_weight_t"))
    yearly = clean.groupBy("year", key).agg(
        exact_sum(foreign_w).alias("_sum"), F.count(foreign_w).alias("_filled"), F.count_if(foreign).alias("_rows"),
    )
    everything = Window.partitionBy()
    per_key = Window.partitionBy(key)
    n_years = F.size(F.collect_set(F.struct("year")).over(everything))
    total = F.when(F.sum("_filled").over(per_key) == F.sum("_rows").over(per_key), exact_sum("_sum", per_key))
    keyed = yearly.select(key, F.sum("_rows").over(per_key).alias("_foreign_rows"), total.alias("_total"),
                          n_years.alias("_years"))
    large = keyed.filter((F.col("_foreign_rows") > 0) & (F.col("_total") > min_total)).dropDuplicates([key])
    mean = (F.col("_total") / F.col("_years") / TONNES_PER_MT).alias("mean_annual_mt")
    ranked = large.select(key, mean)
    order = Window.orderBy(F.asc("mean_annual_mt"), F.asc_nulls_last(key))
    return ranked.withColumn("position", F.row_number().over(order))


def mean_foreign_by_zone(clean: DataFrame, min_total: float = 1e6) -> DataFrame:
    """Mean annual foreign catch per zone name for zones above ``min_total`` t."""
    return _mean_foreign_by(clean, "zone_name", min_total)


def mean_foreign_by_flag(clean: DataFrame, min_total: float = 1e6) -> DataFrame:
    """Mean annual foreign catch per fleet for fleets above ``min_total`` t."""
    return _mean_foreign_by(clean, "prod_iso3", min_total)


def _foreign_series_by(clean: DataFrame, key: str, min_total: float) -> DataFrame:
    # Aggregate by year first; the all-year total is then a small window.
    yearly = _foreign(clean).groupBy("year", key).agg(*strict_sum_parts("live_weight_t"))
    whole = Window.partitionBy(key)
    total = F.when(
        F.sum("_w_filled").over(whole) == F.sum("_w_rows").over(whole), exact_sum("_w_sum", whole)
    )
    kept = yearly.withColumn("_total", total).filter(F.col("_total") > min_total)
    year_total = F.when(F.col("_w_filled") == F.col("_w_rows"), F.col("_w_sum"))
    return kept.select("year", key, (year_total / TONNES_PER_MT).alias("live_weight_mt"))


def foreign_series_by_zone(clean: DataFrame, min_total: float = 15e6) -> DataFrame:
    """Annual foreign catch (million t) of zones whose all-year total exceeds ``min_total``."""
    return _foreign_series_by(clean, "zone_name", min_total)


def foreign_series_by_species(clean: DataFrame, min_total: float = 5e6) -> DataFrame:
    """Annual foreign catch (million t) of species whose all-year total exceeds ``min_total``."""
    return _foreign_series_by(clean, "sciname", min_total)


def low_catch_counts(clean: DataFrame, below: float = 0.1) -> DataFrame:
    """Number of clean totals and number strictly below ``below`` tonnes."""
    return clean.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("live_weight_t") < below).alias("n_below"),
    )


def fleet_zone_matrix(clean: DataFrame) -> DataFrame:
    """Who fishes in whose waters: all-year catch per (fleet, zone)."""
    matrix = clean.groupBy("prod_iso3", "zone_iso3").agg(
        strict_sum("live_weight_t").alias("live_weight_t"),
        F.count_distinct("year").alias("n_years"),
    )
    return matrix.select(
        "prod_iso3", "zone_iso3", tag_domestic_foreign("zone_iso3", "prod_iso3").alias("dwf"),
        "live_weight_t", "n_years",
    )


def catch_by_flag_species_year(clean: DataFrame) -> DataFrame:
    """Yearly catch per fleet and species, its foreign part and zones fished."""
    foreign = F.col("dwf") == "foreign"
    foreign_w = F.when(foreign, F.col("live_weight_t"))
    foreign_rows = F.count_if(foreign)
    foreign_t = F.when(foreign_rows == 0, F.lit(0.0)).when(
        F.count(foreign_w) == foreign_rows, exact_sum(foreign_w)
    )
    return clean.groupBy("year", "prod_iso3", "sciname").agg(
        strict_sum("live_weight_t").alias("live_weight_t"),
        foreign_t.alias("foreign_t"),
        F.count(F.lit(1)).alias("n_zones"),
    )


def _strict_where(condition):
    """Aggregate: strict sum of the weights of rows meeting ``condition``; 0 over none."""
    value = F.when(condition, F.col("live_weight_t"))
    rows = F.count_if(condition)
    return F.when(rows == 0, F.lit(0.0)).when(F.count(value) == rows, exact_sum(value))


def foreign_share_by_flag_year(clean: DataFrame) -> DataFrame:
    """Each fleet's yearly catch at home and abroad, and the foreign share.

    ``domestic_t`` and ``foreign_t`` are strict sums (0 when the fleet has no
    such rows); ``foreign_share`` is null when either is null or both are 0.
    """
    totals = clean.groupBy("year", "prod_iso3").agg(
        _strict_where(F.col("dwf") == "domestic").alias("domestic_t"),
        _strict_where(F.col("dwf") == "foreign").alias("foreign_t"),
    )
    share = F.try_divide(F.col("foreign_t"), F.col("domestic_t") + F.col("foreign_t"))
    return totals.select("year", "prod_iso3", "domestic_t", "foreign_t", share.alias("foreign_share"))


# --------------------------------------------------------------------------
# Trade reports (allocated trade)
# --------------------------------------------------------------------------

SUMMARY_KEYS = ("year", "source_country_iso3c", "exporter_iso3c", "importer_iso3c", "sciname", "zone_iso3", "dwf", "food_or_fmfo")


def allocated_summary(tagged: DataFrame, shares: DataFrame | SizedLookup) -> DataFrame:
    """Allocated tonnage by every column that trade reports group or filter by, with the number of missing weights.

    The reports below can read this smaller table instead of the allocated
    records.  ``tagged`` is eligible trade with its product tag.  It is summed
    before it is split over zones, so that no split row is shuffled.
    """
    weight, share = F.col("live_weight_t"), F.col("prop_by_catch_eez")
    summed = tagged.groupBy(*group_keys(tagged), "exporter_iso3c", "importer_iso3c", "food_or_fmfo").agg(
        exact_sum(weight).alias("_trade_t"), F.count("*").alias("_rows"), F.count_if(weight.isNull()).alias("_missing"))
    return weighed_by_share(summed, shares).select(
        *SUMMARY_KEYS, (F.col("_trade_t") * share).alias("live_weight_t"),
        F.when(share.isNull(), F.col("_rows")).otherwise(F.col("_missing")).alias("missing"))


def known_totals(summary: DataFrame) -> DataFrame:
    """The summary for reports that void a total with a missing weight."""
    return summary.withColumn("live_weight_t", F.when(F.col("missing") == 0, F.col("live_weight_t")))


def unresolved_zone_trade(allocated: DataFrame) -> DataFrame:
    """Allocated tonnage per year and flag from resolved and from unresolved zones.

    Catch whose zone label names no single country (mostly the high seas) is
    spread like any other zone but has no zone code.  ``unresolved_t`` is the
    trade tonnage carried by such catch, ``resolved_t`` the rest; both skip
    missing weights and are 0 over nothing.  Trade that no catch covers at all
    is not counted here (see the mass balance).  ``unresolved_share`` is
    unresolved over both, null when both are 0.
    """
    matched = allocated.filter(F.col("dwf").isNotNull())
    resolved = F.col("zone_iso3").isNotNull()
    totals = matched.groupBy("year", "source_country_iso3c").agg(
        lenient_sum(F.when(resolved, F.col("live_weight_t"))).alias("resolved_t"),
        lenient_sum(F.when(~resolved, F.col("live_weight_t"))).alias("unresolved_t"),
    )
    share = F.try_divide(F.col("unresolved_t"), F.col("resolved_t") + F.col("unresolved_t"))
    return totals.withColumn("unresolved_share", share)

def _species_order() -> list:
    return [F.desc_nulls_last("live_weight_t"), F.asc_nulls_last("sciname")]


def top_foreign_species(allocated: DataFrame, flags: Sequence[str] = FOCUS_FLAGS,
                        year: int = ANALYSIS_YEAR, n: int = 25) -> DataFrame:
    """Each flag's most traded foreign-caught species in ``year``; ties cut at ``n``."""
    rows = allocated.filter(
        F.col("source_country_iso3c").isin(list(flags)) & (F.col("year") == year) & (F.col("dwf") == "foreign")
    )
    totals = rows.groupBy(F.col("source_country_iso3c").alias("flag"), "sciname").agg(
        strict_sum("live_weight_t").alias("live_weight_t")
    )
    return first_n_per_group(totals, ["flag"], _species_order(), n)


def top_foreign_species_by_flag_year(allocated: DataFrame, n: int = 25) -> DataFrame:
    """For every fleet and year, its ``n`` most traded foreign-caught species."""
    rows = allocated.filter(F.col("dwf") == "foreign")
    totals = rows.groupBy("source_country_iso3c", "year", "sciname").agg(
        strict_sum("live_weight_t").alias("live_weight_t")
    )
    return first_n_per_group(totals, ["source_country_iso3c", "year"], _species_order(), n)


def fleet_flows_by_flag(allocated: DataFrame, flag: str = FLEET_SPECIES[0][0],
                        species: str = FLEET_SPECIES[0][1], year: int = ANALYSIS_YEAR) -> DataFrame:
    """Flows fleet -> exporter -> importer of one fleet's species in one year."""
    rows = allocated.filter(
        (F.col("source_country_iso3c") == flag) & (F.col("sciname") == species) & (F.col("year") == year)
    )
    return flow_edges(rows)


def fleet_flows_by_zone(allocated: DataFrame, pairs: Sequence[tuple[str, str]] = FLEET_SPECIES,
                        year: int = ANALYSIS_YEAR) -> DataFrame:
    """Flows zone -> exporter -> importer of fleet/species pairs, keyed by flag."""
    chosen = None
    for flag, species in pairs:
        term = (F.col("source_country_iso3c") == flag) & (F.col("sciname") == species)
        chosen = term if chosen is None else chosen | term
    rows = allocated.filter(chosen & (F.col("year") == year)).withColumnRenamed("source_country_iso3c", "flag")
    return flow_edges(rows, stages=("zone_iso3", "exporter_iso3c", "importer_iso3c"), by=["flag"])


def zone_flows(allocated: DataFrame, zone: str = ZONE_SPECIES[0],
               species: str = ZONE_SPECIES[1]) -> DataFrame:
    """Fleets taking a species in one zone and where it is traded, all years."""
    rows = allocated.filter((F.col("zone_iso3") == zone) & (F.col("sciname") == species))
    return flow_edges(rows)


def zone_flows_in_period(allocated: DataFrame, zone: str = ZONE_SPECIES_PERIOD[0],
                         species: str = ZONE_SPECIES_PERIOD[1], first: int = ZONE_SPECIES_PERIOD[2],
                         last: int = ZONE_SPECIES_PERIOD[3]) -> DataFrame:
    """As :func:`zone_flows`, over the inclusive year range ``first``-``last``."""
    rows = allocated.filter(
        (F.col("zone_iso3") == zone) & (F.col("sciname") == species) & F.col("year").between(first, last)
    )
    return flow_edges(rows)


def zone_flow_edges(allocated: DataFrame) -> DataFrame:
    """Per year, links zone -> exporter -> importer over all allocated trade."""
    return flow_edges(allocated, stages=("zone_iso3", "exporter_iso3c", "importer_iso3c"), by=["year"])


def fishmeal_by_year(tagged: DataFrame) -> DataFrame:
    """Annual allocated tonnage by product tag; unmatched trade adds nothing."""
    return tagged.groupBy("year", "food_or_fmfo").agg(lenient_sum("live_weight_t").alias("live_weight_t"))


# --------------------------------------------------------------------------
# Fishmeal reports (fishmeal flows)
# --------------------------------------------------------------------------

def _top_by(fishmeal: DataFrame, key: str, n: int) -> DataFrame:
    totals = fishmeal.groupBy(key).agg(lenient_sum("live_weight_t").alias("live_weight_t"))
    return top_k_with_ties(totals, "live_weight_t", n)


def top_fishmeal_zones(fishmeal: DataFrame, n: int = 10) -> DataFrame:
    """Catch zones supplying the most fishmeal, ties at the cut kept."""
    return _top_by(fishmeal, "source_country_iso3c", n)


def top_fishmeal_importers(fishmeal: DataFrame, n: int = 10) -> DataFrame:
    """Countries importing the most fishmeal, ties at the cut kept."""
    return _top_by(fishmeal, "importer_iso3c", n)


def _in_top(fishmeal: DataFrame, key: str, n: int) -> DataFrame:
    return semi_join_members(fishmeal, _top_by(fishmeal, key, n), key)


def _in_watchlist(fishmeal: DataFrame, key: str, n: int, watchlist: Sequence[str]) -> DataFrame:
    # Watch-list members already among the top n are reported with the top.
    listed = fishmeal.filter(F.col(key).isin(list(watchlist)))
    top = _top_by(fishmeal, key, n).select(F.col(key).alias("_top"))
    return listed.join(top, F.col(key) == F.col("_top"), "left_anti")


def fishmeal_species_top_zones(fishmeal: DataFrame, n: int = 10, n_facets: int = 10,
                               min_share: float = 0.1) -> DataFrame:
    """Annual species tonnage per top fishmeal source zone, minor species pooled."""
    return faceted_series(_in_top(fishmeal, "source_country_iso3c", n), "zone_name", "sciname", n_facets, min_share)


def fishmeal_species_watch_zones(fishmeal: DataFrame, watchlist: Sequence[str] = WATCHLIST, n: int = 10,
                                 n_facets: int = 10, min_share: float = 0.15) -> DataFrame:
    """As :func:`fishmeal_species_top_zones` for watch-list zones outside the top."""
    rows = _in_watchlist(fishmeal, "source_country_iso3c", n, watchlist)
    return faceted_series(rows, "zone_name", "sciname", n_facets, min_share)


def fishmeal_species_top_importers(fishmeal: DataFrame, n: int = 10, n_facets: int = 10,
                                   min_share: float = 0.1) -> DataFrame:
    """Annual species tonnage per top fishmeal importer, minor species pooled."""
    return faceted_series(_in_top(fishmeal, "importer_iso3c", n), "importer_iso3c", "sciname", n_facets, min_share)


def fishmeal_species_watch_importers(fishmeal: DataFrame, watchlist: Sequence[str] = WATCHLIST, n: int = 10,
                                     n_facets: int = 12, min_share: float = 0.1) -> DataFrame:
    """As :func:`fishmeal_species_top_importers` for watch-list importers outside the top."""
    rows = _in_watchlist(fishmeal, "importer_iso3c", n, watchlist)
    return faceted_series(rows, "importer_iso3c", "sciname", n_facets, min_share)


def fishmeal_zones_top_importers(fishmeal: DataFrame, n: int = 10, n_facets: int = 10,
                                 min_share: float = 0.1) -> DataFrame:
    """Stacked annual tonnage by source zone per top importer, years filled."""
    rows = _in_top(fishmeal, "importer_iso3c", n)
    return faceted_series(rows, "importer_iso3c", "zone_name", n_facets, min_share, fill_years=True)


def fishmeal_zones_watch_importers(fishmeal: DataFrame, watchlist: Sequence[str] = WATCHLIST, n: int = 10,
                                   n_facets: int = 12, min_share: float = 0.1) -> DataFrame:
    """As :func:`fishmeal_zones_top_importers` for watch-list importers outside the top."""
    rows = _in_watchlist(fishmeal, "importer_iso3c", n, watchlist)
    return faceted_series(rows, "importer_iso3c", "zone_name", n_facets, min_share, fill_years=True)


FISHMEAL_SUMMARY_KEYS = ("year", "source_country_iso3c", "zone_name", "importer_iso3c", "sciname")


def fishmeal_summary(fishmeal: DataFrame) -> DataFrame:
    """Fishmeal tonnage per year, source zone, zone name, importer and species.

    Every fishmeal report sums weights ignoring nulls over these columns, so
    they can all read this much smaller table instead of the flows.
    """
    return fishmeal.groupBy(*FISHMEAL_SUMMARY_KEYS).agg(lenient_sum("live_weight_t").alias("live_weight_t"))


def fishmeal_species_by_importer(fishmeal: DataFrame, n_facets: int = 10, min_share: float = 0.1) -> DataFrame:
    """Annual species tonnage for the largest fishmeal importers, minor species pooled."""
    return faceted_series(fishmeal, "importer_iso3c", "sciname", n_facets, min_share)


# --------------------------------------------------------------------------
# Mass balance
# --------------------------------------------------------------------------

def _balance_aggregates() -> list:
    known = F.sum("known") == F.sum("rows")
    original = F.when(known, exact_sum("original_t"))
    allocated = F.when(known & (F.count("split_t") == F.count("*")), exact_sum("split_t"))
    return [
        original.alias("original_t"),
        allocated.alias("allocated_t"),
        F.sum("split_rows").alias("allocated_rows"),
        exact_sum("lost_t").alias("unallocated_t"),
        (allocated - original).alias("difference_t"),
    ]


def mass_balance_by_flag_year(terms: DataFrame) -> DataFrame:
    """Allocated against original marine capture tonnage per (year, flag).

    ``terms`` is :func:`catchflow.operators.allocation.balance_terms`.  When
    both totals are known their difference should be within 1e-6 x original
    + 1e-6.
    """
    return terms.groupBy("year", "source_country_iso3c").agg(*_balance_aggregates())


def mass_balance(terms: DataFrame, flag: str = "CHN", year: int = ANALYSIS_YEAR) -> DataFrame:
    """One-row mass balance of one flag and year; all totals are 0 if it has no trade."""
    own = terms.filter((F.col("source_country_iso3c") == flag) & (F.col("year") == year))
    totals = own.agg(F.count("*").alias("_keys"), *_balance_aggregates())
    none = F.col("_keys") == 0
    tonnes = [F.when(none, 0.0).otherwise(F.col(c)).alias(c) for c in ("original_t", "allocated_t")]
    return totals.select(
        F.lit(flag).alias("flag"), F.lit(year).cast("int").alias("year"), *tonnes,
        F.coalesce("allocated_rows", F.lit(0)).cast("bigint").alias("allocated_rows"),
        F.coalesce("unallocated_t", F.lit(0.0)).alias("unallocated_t"),
        F.when(none, 0.0).otherwise(F.col("difference_t")).alias("difference_t"),
    )
