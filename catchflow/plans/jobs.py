"""Runnable jobs: each takes a session and a source folder and returns a DataFrame.

A source folder holds the catch, trade and lookup tables (see
:mod:`catchflow.sources.tables`).  :class:`Pipeline` builds the analysis
stages lazily; jobs pick the stage they report on.  Jobs about one fleet,
year or species *scope* the pipeline: the filter is applied to both raw
tables before the shares are computed, which is exact because the shares are
computed within (year, fleet, species) groups, and lets Spark prune the
Parquet scans.  Zone and domestic/foreign filters are never scoped this way;
they apply after allocation, since they would change the shares.

Jobs that store a stage table write it under :func:`catchflow.session.output_root`
(or ``output_dir``) and return the stored table, read back.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catchflow import schemas
from catchflow.functions.sums import lenient_sum
from catchflow.functions.tags import FISHMEAL_HS6
from catchflow.operators import allocation, countries, flows, products
from catchflow.operators.lookups import SizedLookup, checked_broadcast, sized_lookup
from catchflow.plans import audits, country_balances, estimates, publishing, record_checks, reports
from catchflow.plans.sinks import read_stored, run_concurrently, write_by_year, write_table, write_tables
from catchflow.session import output_root, shared_folder
from catchflow.sources import tables


class Pipeline:
    """The analysis stages of one source folder, built lazily.

    ``years``, ``flags`` and ``species`` restrict both raw tables before any
    work; ``products`` restricts the trade to be allocated (the shares do not
    depend on it).  Leave them unset for the whole analysis.
    """

    def __init__(self, spark: SparkSession, source_dir: str, years: Iterable[int] | None = None,
                 flags: Iterable[str] | None = None, species: Iterable[str] | None = None,
                 products: Iterable[str] | None = None):
        self.spark = spark
        self.source_dir = source_dir
        self.scope = {
            "years": None if years is None else list(years),
            "flags": None if flags is None else list(flags),
            "species": None if species is None else list(species),
        }
        self.products = None if products is None else list(products)

    @cached_property
    def catch(self) -> DataFrame:
        return tables.read_catch(self.spark, self.source_dir, **self.scope)

    @cached_property
    def trade(self) -> DataFrame:
        return tables.read_trade(self.spark, self.source_dir, **self.scope)

    @cached_property
    def countries(self) -> DataFrame:
        return tables.read_countries(self.spark, self.source_dir)

    @cached_property
    def label_totals(self) -> DataFrame:
        return allocation.label_totals(self.catch)

    @cached_property
    def dictionary(self) -> DataFrame:
        # One row per distinct label: stored, counted and broadcast when its
        # size allows, so the catch totals are not shuffled by label.
        return checked_broadcast(countries.zone_dictionary(self.label_totals, self.countries))

    @cached_property
    def resolved(self) -> DataFrame:
        # Every catch record meets the label dictionary: broadcast it once its
        # size is known, so the records are never shuffled for the lookup.
        # The dictionary is built from the label column alone (one pruned scan).
        labels = countries.zone_dictionary(self.catch.select("eez"), self.countries)
        return countries.resolve_zones(self.catch, checked_broadcast(labels))

    @cached_property
    def clean(self) -> DataFrame:
        return allocation.clean_production(self.label_totals, self.dictionary)

    @cached_property
    def shares(self) -> DataFrame:
        return allocation.zone_shares(self.clean)

    @cached_property
    def eligible(self) -> DataFrame:
        trade = tables.read_trade(self.spark, self.source_dir, products=self.products,
                                  marine_capture=True, **self.scope)
        return allocation.marine_capture(trade)

    @cached_property
    def share_lookup(self) -> SizedLookup:
        """The shares stored once and sized; every join to trade reuses them."""
        return allocation.share_lookup(self.shares)

    @cached_property
    def allocated(self) -> DataFrame:
        return allocation.allocate_trade(self.eligible, self.share_lookup)

    @cached_property
    def allocated_by_year(self) -> DataFrame:
        """As ``allocated``, with the rows of a year together, ready to be stored by year."""
        return allocation.allocate_trade(self.eligible, self.share_lookup, by_year=True)

    def totals(self, by: Iterable[str] = (), strict: bool = False) -> DataFrame:
        """Allocated tonnage per (year, flag, species, *by), without the record fan-out."""
        return allocation.allocated_totals(self.eligible, self.share_lookup, list(by), strict)

    @cached_property
    def balance_terms(self) -> DataFrame:
        return allocation.balance_terms(self.eligible, self.share_lookup)

    @cached_property
    def unmatched(self) -> DataFrame:
        return allocation.unmatched_trade(self.eligible, self.share_lookup)

    @cached_property
    def fishmeal(self) -> DataFrame:
        return allocation.fishmeal_flows(self.allocated)


FLOW_COLUMNS = ("exporter_iso3c", "importer_iso3c")


def _fishmeal(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fishmeal flows, allocating only fishmeal trade (the shares are unaffected)."""
    return Pipeline(spark, source_dir, products=[FISHMEAL_HS6]).fishmeal


def _fishmeal_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fishmeal tonnage per year, zone, importer and species, checkpointed.

    Fishmeal trade is summed per (year, flag, species, importer) before it is
    spread over the zones, then reduced to the columns the fishmeal reports
    read.  Each report reads this table several times (rankings, membership,
    series, years), so it is checkpointed to the shared folder once.
    """
    p = Pipeline(spark, source_dir, products=[FISHMEAL_HS6])
    shared_folder(spark)
    return reports.fishmeal_summary(_fishmeal_by_importer(p.eligible, p.share_lookup)).checkpoint(eager=True)


def _fishmeal_by_importer(fishmeal: DataFrame, shares: SizedLookup) -> DataFrame:
    """Fishmeal trade summed by importer before it is spread over the zones, in the columns of fishmeal flows."""
    return allocation.allocated_totals(fishmeal, shares, ["importer_iso3c"]).select(
        "year", F.col("zone_iso3").alias("source_country_iso3c"), "zone_name", "importer_iso3c", "sciname",
        "live_weight_t",
    )


def _out(spark: SparkSession, source_dir: str, output_dir: str | None, name: str) -> str:
    return f"{(output_dir or output_root(spark, source_dir)).rstrip('/')}/{name}"


# --------------------------------------------------------------------------
# Ingest and extracts (stored)
# --------------------------------------------------------------------------

def production_ingest(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Store the catch extract as the raw catch table and return it."""
    path = _out(spark, source_dir, output_dir, "raw_catch")
    write_table(tables.read_catch(spark, source_dir), path)
    return read_stored(spark, path, schemas.CATCH)


def trade_ingest(spark: SparkSession, source_dir: str, output_dir: str | None = None,
                 years: Iterable[int] | None = None) -> DataFrame:
    """Store the trade estimates partitioned by year and return them."""
    path = _out(spark, source_dir, output_dir, "trade")
    write_by_year(tables.read_trade(spark, source_dir), path, years)
    return read_stored(spark, path, schemas.TRADE)


def taxa_codes_extract(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Store the product-to-species table with repaired codes and return it."""
    path = _out(spark, source_dir, output_dir, "product_taxa")
    write_table(products.normalize_taxa_codes(tables.read_taxa(spark, source_dir)), path)
    return read_stored(spark, path, schemas.TAXA_LOOKUP)


def normalize_taxa_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """The product-to-species table with repaired product codes and revisions, not stored."""
    return products.normalize_taxa_codes(tables.read_taxa(spark, source_dir))


def species_extract(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Store the species name lookup and return it."""
    path = _out(spark, source_dir, output_dir, "species")
    write_table(products.species_lookup(tables.read_species(spark, source_dir)), path)
    return read_stored(spark, path, schemas.SPECIES_LOOKUP)


# --------------------------------------------------------------------------
# Core stages
# --------------------------------------------------------------------------

def clean_production(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Store clean production partitioned by year and return it."""
    path = _out(spark, source_dir, output_dir, "clean_production")
    write_by_year(Pipeline(spark, source_dir).clean, path)
    return read_stored(spark, path, schemas.CLEAN_PRODUCTION)


def zone_shares(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fraction of each (year, fleet, species) catch taken in each zone."""
    return Pipeline(spark, source_dir).shares


def allocate_trade(spark: SparkSession, source_dir: str, output_dir: str | None = None,
                   years: Iterable[int] | None = None) -> DataFrame:
    """Store allocated trade partitioned by year and return it.

    With ``years`` only those years are recomputed (both raw tables are
    scoped to them) and only their folders replaced.
    """
    path = _out(spark, source_dir, output_dir, "allocated_trade")
    write_by_year(Pipeline(spark, source_dir, years=years).allocated_by_year, path, years, gathered=True)
    return read_stored(spark, path, schemas.ALLOCATED_TRADE)


def fishmeal_flows(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Store fishmeal flows partitioned by year and return them."""
    path = _out(spark, source_dir, output_dir, "fishmeal_flows")
    trade = Pipeline(spark, source_dir, products=[FISHMEAL_HS6]).allocated_by_year
    write_by_year(allocation.fishmeal_flows(trade), path, gathered=True)
    return read_stored(spark, path, schemas.FISHMEAL_FLOWS)


def unmatched_trade(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Store the trade that no catch share covers as a quarantine table."""
    path = _out(spark, source_dir, output_dir, "unmatched_trade")
    write_table(Pipeline(spark, source_dir).unmatched, path)
    return read_stored(spark, path, schemas.TRADE)


def allocation_fanout_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many zones each marine capture trade record is split across."""
    p = Pipeline(spark, source_dir)
    return allocation.allocation_fanout(p.eligible, p.share_lookup)


def attach_common_name(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fishmeal flows with each species' common name."""
    species = products.species_lookup(tables.read_species(spark, source_dir))
    return products.attach_common_name(_fishmeal(spark, source_dir), species)


# --------------------------------------------------------------------------
# Countries and labels
# --------------------------------------------------------------------------

def split_zone_label(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct zone label with the text before and inside its bracket."""
    return countries.split_zone_label(tables.read_catch(spark, source_dir))


def country_name_to_iso3(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct zone label with the one country code whose pattern it contains."""
    catch = tables.read_catch(spark, source_dir)
    return countries.country_name_to_iso3(catch.select(F.col("eez").alias("label")),
                                           tables.read_countries(spark, source_dir))


def country_pattern_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Country rows whose name is not found by exactly their own pattern."""
    return countries.country_pattern_check(tables.read_countries(spark, source_dir))


def resolve_zones(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each catch row with its zone code and that code's country name."""
    return Pipeline(spark, source_dir).resolved.select("record_id", "eez", "zone_code", "zone_code_name")


def iso3_to_country_name(spark: SparkSession, source_dir: str) -> DataFrame:
    """English name of every code used in trade, null where unknown."""
    codes = audits.trade_codes(tables.read_trade(spark, source_dir))
    return countries.iso3_to_country_name(codes, tables.read_countries(spark, source_dir))


def _standardized_trade_codes(spark: SparkSession, source_dir: str, through: str) -> DataFrame:
    cn = tables.read_countries(spark, source_dir)
    named = countries.iso3_to_country_name(audits.trade_codes(tables.read_trade(spark, source_dir)), cn)
    return countries.standardize_countries(named, "iso3c", "name", cn, through=through).select(
        "iso3c", "name", "std_iso3", "std_name"
    )


def standardize_countries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every code seen in trade with its standardised sovereign code and name."""
    return _standardized_trade_codes(spark, source_dir, "canonical_country_name")


def territory_to_sovereign(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every code seen in trade with the sovereign state of its territory (first step)."""
    return _standardized_trade_codes(spark, source_dir, "territory_to_sovereign")


def recode_taiwan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trade codes standardised through the Taiwan renaming (second step)."""
    return _standardized_trade_codes(spark, source_dir, "recode_taiwan")


def merge_luxembourg(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trade codes standardised through the Luxembourg merger (third step)."""
    return _standardized_trade_codes(spark, source_dir, "merge_luxembourg")


def bucket_nei(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trade codes standardised through the not-elsewhere-included bucket (fourth step)."""
    return _standardized_trade_codes(spark, source_dir, "bucket_nei")


def canonical_country_name(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trade codes after the last step, which names each code again from the country table."""
    return _standardized_trade_codes(spark, source_dir, "canonical_country_name")


def trade_role_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct codes of each trade role."""
    return audits.trade_role_codes(tables.read_trade(spark, source_dir))


# --------------------------------------------------------------------------
# Catch reports
# --------------------------------------------------------------------------

def landings_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.landings_by_year(Pipeline(spark, source_dir).clean)


def landings_by_flag_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.landings_by_flag_year(Pipeline(spark, source_dir).clean)


def mean_foreign_by_zone(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.mean_foreign_by_zone(Pipeline(spark, source_dir).clean)


def mean_foreign_by_flag(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.mean_foreign_by_flag(Pipeline(spark, source_dir).clean)


def foreign_series_by_zone(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.foreign_series_by_zone(Pipeline(spark, source_dir).clean)


def foreign_series_by_species(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.foreign_series_by_species(Pipeline(spark, source_dir).clean)


def low_catch_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.low_catch_counts(Pipeline(spark, source_dir).clean)


def fleet_zone_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.fleet_zone_matrix(Pipeline(spark, source_dir).clean)


def catch_by_flag_species_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.catch_by_flag_species_year(Pipeline(spark, source_dir).clean)


def foreign_share_by_flag_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each fleet's yearly catch at home and abroad, and the foreign share."""
    return reports.foreign_share_by_flag_year(Pipeline(spark, source_dir).clean)


# --------------------------------------------------------------------------
# Trade reports
# --------------------------------------------------------------------------

def unresolved_zone_trade(spark: SparkSession, source_dir: str) -> DataFrame:
    """Allocated trade tonnage per year and flag from resolved and unresolved zones."""
    return reports.unresolved_zone_trade(Pipeline(spark, source_dir).totals())


def top_foreign_species(spark: SparkSession, source_dir: str) -> DataFrame:
    """China's and Spain's most traded foreign-caught species in 2019."""
    p = Pipeline(spark, source_dir, years=[reports.ANALYSIS_YEAR], flags=reports.FOCUS_FLAGS)
    return reports.top_foreign_species(p.totals(strict=True))


def top_foreign_species_by_flag_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.top_foreign_species_by_flag_year(Pipeline(spark, source_dir).totals(strict=True))


def fleet_flows_by_flag(spark: SparkSession, source_dir: str) -> DataFrame:
    flag, species = reports.FLEET_SPECIES[0]
    p = Pipeline(spark, source_dir, years=[reports.ANALYSIS_YEAR], flags=[flag], species=[species])
    return reports.fleet_flows_by_flag(p.totals(FLOW_COLUMNS), flag, species)


def fleet_flows_by_zone(spark: SparkSession, source_dir: str) -> DataFrame:
    pairs = reports.FLEET_SPECIES
    p = Pipeline(spark, source_dir, years=[reports.ANALYSIS_YEAR],
                 flags=[f for f, _ in pairs], species=[s for _, s in pairs])
    return reports.fleet_flows_by_zone(p.totals(FLOW_COLUMNS), pairs)


def zone_flows(spark: SparkSession, source_dir: str) -> DataFrame:
    zone, species = reports.ZONE_SPECIES
    return reports.zone_flows(Pipeline(spark, source_dir, species=[species]).totals(FLOW_COLUMNS), zone, species)


def zone_flows_in_period(spark: SparkSession, source_dir: str) -> DataFrame:
    zone, species, first, last = reports.ZONE_SPECIES_PERIOD
    p = Pipeline(spark, source_dir, years=range(first, last + 1), species=[species])
    return reports.zone_flows_in_period(p.totals(FLOW_COLUMNS), zone, species, first, last)


def flow_edges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Links fleet -> exporter -> importer over all allocated trade."""
    return flows.flow_edges(Pipeline(spark, source_dir).totals(FLOW_COLUMNS))


def zone_flow_edges(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.zone_flow_edges(Pipeline(spark, source_dir).totals(FLOW_COLUMNS))


def mass_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    """China's 2019 allocated against original marine capture tonnage."""
    p = Pipeline(spark, source_dir, years=[reports.ANALYSIS_YEAR], flags=["CHN"])
    return reports.mass_balance(p.balance_terms, "CHN", reports.ANALYSIS_YEAR)


def mass_balance_by_flag_year(spark: SparkSession, source_dir: str) -> DataFrame:
    p = Pipeline(spark, source_dir)
    return reports.mass_balance_by_flag_year(p.balance_terms)


def consumption_flows(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Store what each country keeps of every zone's fish, by year, and return it."""
    path = _out(spark, source_dir, output_dir, "consumption_flows")
    p = Pipeline(spark, source_dir)
    # Summed by one country at a time, far fewer rows are spread over the zones than by pairs of them.
    imported, exported = p.totals(["importer_iso3c"]), p.totals(["exporter_iso3c"])
    write_by_year(country_balances.consumption_flows(p.clean, imported, exported), path)
    return read_stored(spark, path, schemas.CONSUMPTION_FLOWS)


def country_profiles(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Store every country's yearly catch and trade profile and return it."""
    path = _out(spark, source_dir, output_dir, "country_profiles")
    p = Pipeline(spark, source_dir)
    traded = allocation.foreign_caught_totals(allocation.with_product_tag(p.eligible), p.share_lookup,
                                              [*FLOW_COLUMNS, "food_or_fmfo"])
    write_by_year(country_balances.country_profiles(p.clean, traded), path)
    return read_stored(spark, path, schemas.COUNTRY_PROFILES)


def publish_allocated_trade(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Store allocated trade, weigh the stored rows against their origin and release the years that balance.

    A year that does not balance keeps its earlier release, if it has one.
    Returns one row per year.
    """
    candidate = _out(spark, source_dir, output_dir, "allocated_trade_candidate")
    released = _out(spark, source_dir, output_dir, "allocated_trade_released")
    p = Pipeline(spark, source_dir)
    write_by_year(p.allocated_by_year, candidate, gathered=True)
    stored = read_stored(spark, candidate, schemas.ALLOCATED_TRADE)
    balance = publishing.stored_balance(p.eligible, p.share_lookup, stored).checkpoint()
    years = [r.year for r in balance.where("published").select("year").collect()]
    if years:
        write_by_year(stored, released, years, gathered=True)
    return balance


def take_over_release(spark: SparkSession, source_dir: str, old: Pipeline, stored: str) -> DataFrame:
    """Bring allocated trade in folder ``stored`` up to the folder's catch, and return what changes in every zone.

    ``old`` has the catch release that the stored trade was allocated by.
    Only years with other shares than before are allocated anew and replaced.
    The shares of each release are stored once, for the report, the comparison and the allocation.
    """
    new = Pipeline(spark, source_dir)
    shared_folder(spark)
    impact = publishing.release_impact({"old": (old.clean, old.totals()), "new": (new.clean, new.totals())}).checkpoint()
    if years := publishing.changed_years(old.share_lookup, new.share_lookup):
        trade = new.eligible.where(F.col("year").isin(years))
        shares = sized_lookup(new.share_lookup.table.where(F.col("_s_year").isin(years)))
        write_by_year(allocation.allocate_trade(trade, shares, by_year=True), stored, years, gathered=True)
    return impact


def rescue_unmatched_trade(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Store trade without catch in its own year, allocated by the nearest year, and return it.

    What no year covers is also stored alone, as a quarantine table.
    """
    path = _out(spark, source_dir, output_dir, "rescued_trade")
    p = Pipeline(spark, source_dir)
    write_by_year(estimates.rescued_trade(p.eligible, p.shares), path)
    rescued = read_stored(spark, path, schemas.RESCUED_TRADE)
    write_table(rescued.where("share_year is null").select(*schemas.names(schemas.TRADE)),
                _out(spark, source_dir, output_dir, "trade_without_zone"))
    return rescued


def zone_trade_uncertainty(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly traded tonnage expected from every zone, with its standard deviation."""
    p = Pipeline(spark, source_dir)
    return estimates.zone_trade_uncertainty(p.eligible, p.shares)


def displaced_local_catch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where the local fleet's catch of a species shrinks while that of foreign fleets grows."""
    return estimates.displaced_local_catch(Pipeline(spark, source_dir).clean)


def high_seas_fate(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """What became of high-seas catch; its flows from fleet to exporter to importer are stored by year."""
    p = Pipeline(spark, source_dir)
    shared_folder(spark)
    trade = estimates.high_seas_trade(p.eligible, estimates.high_seas_shares(p.catch)).checkpoint()
    flows_by_year = trade.where("traded").groupBy(
        "year", F.col("prod_iso3").alias("source_country_iso3c"), "exporter_iso3c", "importer_iso3c", "sciname").agg(
        lenient_sum("live_weight_t").alias("live_weight_t"))
    write_by_year(flows_by_year, _out(spark, source_dir, output_dir, "high_seas_flows"))
    return estimates.high_seas_fate(trade)


# --------------------------------------------------------------------------
# Fishmeal reports
# --------------------------------------------------------------------------

def fishmeal_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    p = Pipeline(spark, source_dir)
    tagged = allocation.with_product_tag(p.eligible)
    return reports.fishmeal_by_year(allocation.allocated_totals(tagged, p.share_lookup, ["food_or_fmfo"]))


def top_fishmeal_zones(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.top_fishmeal_zones(_fishmeal_summary(spark, source_dir))


def top_fishmeal_importers(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.top_fishmeal_importers(_fishmeal_summary(spark, source_dir))


def fishmeal_species_top_zones(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.fishmeal_species_top_zones(_fishmeal_summary(spark, source_dir))


def fishmeal_species_watch_zones(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.fishmeal_species_watch_zones(_fishmeal_summary(spark, source_dir))


def fishmeal_species_top_importers(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.fishmeal_species_top_importers(_fishmeal_summary(spark, source_dir))


def fishmeal_species_watch_importers(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.fishmeal_species_watch_importers(_fishmeal_summary(spark, source_dir))


def fishmeal_zones_top_importers(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.fishmeal_zones_top_importers(_fishmeal_summary(spark, source_dir))


def fishmeal_zones_watch_importers(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.fishmeal_zones_watch_importers(_fishmeal_summary(spark, source_dir))


def faceted_series(spark: SparkSession, source_dir: str) -> DataFrame:
    """Annual species tonnage for the largest fishmeal importers, minor species pooled."""
    return reports.fishmeal_species_by_importer(_fishmeal_summary(spark, source_dir))


def species_common_name_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fishmeal tonnage per species whose common name is missing, absent or listed twice."""
    species = products.species_lookup(tables.read_species(spark, source_dir))
    return products.common_name_coverage(_fishmeal_summary(spark, source_dir), species)


# --------------------------------------------------------------------------
# Audits
# --------------------------------------------------------------------------

def code_cardinality(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.code_cardinality(tables.read_trade(spark, source_dir), tables.read_catch(spark, source_dir))


def code_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.code_coverage(tables.read_trade(spark, source_dir), tables.read_catch(spark, source_dir))


def unresolved_zones(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.unresolved_zones(Pipeline(spark, source_dir).resolved)


def missing_standard_code(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.missing_standard_code(Pipeline(spark, source_dir).resolved)


def missing_standard_name(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.missing_standard_name(Pipeline(spark, source_dir).resolved)


def label_resolution_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Labels, catch rows and tonnes per way of resolving a zone label."""
    p = Pipeline(spark, source_dir)
    paths = checked_broadcast(countries.zone_label_paths(p.label_totals, p.countries))
    return audits.label_resolution_summary(p.label_totals, paths)


def catch_outside_trade(spark: SparkSession, source_dir: str) -> DataFrame:
    p = Pipeline(spark, source_dir)
    return audits.catch_outside_trade(p.resolved, p.trade)


def zones_outside_trade(spark: SparkSession, source_dir: str) -> DataFrame:
    p = Pipeline(spark, source_dir)
    return audits.zones_outside_trade(audits.catch_outside_trade(p.resolved, p.trade))


def unmatched_trade_causes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Why trade finds no catch to be allocated by, per year, fleet and species."""
    p = Pipeline(spark, source_dir)
    return record_checks.unmatched_trade_causes(p.unmatched, p.clean)


def product_species_check(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Traded species that their product code cannot contain; the failing records are stored."""
    path = _out(spark, source_dir, output_dir, "impossible_products")
    taxa = products.normalize_taxa_codes(tables.read_taxa(spark, source_dir))
    write_table(record_checks.impossible_products(tables.read_trade(spark, source_dir), taxa), path)
    return record_checks.product_species_check(read_stored(spark, path, schemas.IMPOSSIBLE_PRODUCTS))


def double_count_audit(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Repeated catch and trade records per year; the surplus records are stored."""
    shared_folder(spark)
    sources = {}
    for name, records in (("catch", tables.read_catch(spark, source_dir)), ("trade", tables.read_trade(spark, source_dir))):
        repeated = record_checks.repeated_contents(records).checkpoint()
        write_table(record_checks.surplus_records(records, repeated),
                    _out(spark, source_dir, output_dir, f"surplus_{name}"))
        sources[name] = (records, repeated)
    return record_checks.double_count_audit(sources)


# --------------------------------------------------------------------------
# End-to-end runs
# --------------------------------------------------------------------------

def _summarise(spark: SparkSession, stored: dict[str, str]) -> DataFrame:
    """``(output, n_rows)`` for every stored output, counted from the stored files."""
    counts = None
    for name, path in stored.items():
        part = spark.read.parquet(path).agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("output"), "n_rows"
        )
        counts = part if counts is None else counts.unionByName(part)
    return counts


def distant_water_run(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """The whole catch and trade analysis from the raw extracts to every report.

    Stage tables are stored first (raw catch, trade, clean production,
    allocated trade, fishmeal flows and the unmatched-trade quarantine); the
    reports then read the stored stages, so a lost executor only costs the
    work since the last stored stage.  Returns the row count of every output,
    and in ``difference_t`` by how much the stored allocated trade misses the
    weight of the trade it was made from (null for other outputs).
    """
    root = (output_dir or output_root(spark, source_dir)).rstrip("/") + "/distant_water"
    p = Pipeline(spark, source_dir)
    stored = {
        "raw_catch": f"{root}/raw_catch",
        "trade": f"{root}/trade",
        "clean_production": f"{root}/clean_production",
        "allocated_trade": f"{root}/allocated_trade",
        "fishmeal_flows": f"{root}/fishmeal_flows",
        "unmatched_trade": f"{root}/unmatched_trade",
    }
    run_concurrently([
        lambda: write_table(p.catch, stored["raw_catch"]),
        lambda: write_by_year(p.trade, stored["trade"]),
    ])
    catch = read_stored(spark, stored["raw_catch"], schemas.CATCH)
    trade = read_stored(spark, stored["trade"], schemas.TRADE)
    totals = allocation.label_totals(catch)
    dictionary = checked_broadcast(countries.zone_dictionary(totals, p.countries))
    write_by_year(allocation.clean_production(totals, dictionary), stored["clean_production"])
    clean = read_stored(spark, stored["clean_production"], schemas.CLEAN_PRODUCTION)
    # Three joins of trade with the shares follow.
    eligible, shares = allocation.stored_by_key(
        allocation.marine_capture(trade), allocation.share_lookup(allocation.zone_shares(clean)))
    run_concurrently([
        lambda: write_by_year(allocation.allocate_trade(eligible, shares, by_year=True), stored["allocated_trade"], gathered=True),
        lambda: write_table(allocation.unmatched_trade(eligible, shares), stored["unmatched_trade"]),
    ])
    allocated = read_stored(spark, stored["allocated_trade"], schemas.ALLOCATED_TRADE)
    unmatched = read_stored(spark, stored["unmatched_trade"], schemas.TRADE)
    write_by_year(allocation.fishmeal_flows(allocated), stored["fishmeal_flows"], gathered=True)
    # Every fishmeal report sums over the same few columns: store that summary once.
    stored["fishmeal_summary"] = f"{root}/fishmeal_summary"
    fishmeal = _fishmeal_by_importer(eligible.where(F.col("hs6") == FISHMEAL_HS6), shares)
    write_table(reports.fishmeal_summary(fishmeal), stored["fishmeal_summary"])
    summary = spark.read.parquet(stored["fishmeal_summary"])
    stored["allocated_summary"] = f"{root}/allocated_summary"
    write_table(reports.allocated_summary(allocation.with_product_tag(eligible), shares), stored["allocated_summary"])
    totals = spark.read.parquet(stored["allocated_summary"])

    outputs = {
        "landings_by_year": reports.landings_by_year(clean),
        "landings_by_flag_year": reports.landings_by_flag_year(clean),
        "mean_foreign_by_zone": reports.mean_foreign_by_zone(clean),
        "mean_foreign_by_flag": reports.mean_foreign_by_flag(clean),
        "foreign_series_by_zone": reports.foreign_series_by_zone(clean),
        "foreign_series_by_species": reports.foreign_series_by_species(clean),
        "low_catch_counts": reports.low_catch_counts(clean),
        "fleet_zone_matrix": reports.fleet_zone_matrix(clean),
        "foreign_share_by_flag_year": reports.foreign_share_by_flag_year(clean),
        "catch_by_flag_species_year": reports.catch_by_flag_species_year(clean),
        "flow_edges": flows.flow_edges(totals),
        "zone_flow_edges": reports.zone_flow_edges(totals),
        "faceted_series": reports.fishmeal_species_by_importer(summary),
        "top_foreign_species": reports.top_foreign_species(reports.known_totals(totals)),
        "top_foreign_species_by_flag_year": reports.top_foreign_species_by_flag_year(reports.known_totals(totals)),
        "stored_balance": publishing.stored_balance(eligible, shares, allocated),
        "mass_balance_by_flag_year": reports.mass_balance_by_flag_year(allocation.balance_terms(eligible, shares)),
        "unresolved_zone_trade": reports.unresolved_zone_trade(totals),
        "fleet_flows_by_flag": reports.fleet_flows_by_flag(totals),
        "fleet_flows_by_zone": reports.fleet_flows_by_zone(totals),
        "zone_flows": reports.zone_flows(totals),
        "zone_flows_in_period": reports.zone_flows_in_period(totals),
        "fishmeal_by_year": reports.fishmeal_by_year(totals),
        "top_fishmeal_zones": reports.top_fishmeal_zones(summary),
        "top_fishmeal_importers": reports.top_fishmeal_importers(summary),
        "fishmeal_species_top_zones": reports.fishmeal_species_top_zones(summary),
        "fishmeal_species_watch_zones": reports.fishmeal_species_watch_zones(summary),
        "fishmeal_species_top_importers": reports.fishmeal_species_top_importers(summary),
        "fishmeal_species_watch_importers": reports.fishmeal_species_watch_importers(summary),
        "fishmeal_zones_top_importers": reports.fishmeal_zones_top_importers(summary),
        "fishmeal_zones_watch_importers": reports.fishmeal_zones_watch_importers(summary),
    }
    stored.update(write_tables(outputs, f"{root}/reports"))
    gaps = spark.read.parquet(stored["stored_balance"]).agg(lenient_sum(F.abs("difference_t"))).first()[0]
    return _summarise(spark, stored).withColumn("difference_t", F.when(F.col("output") == "allocated_trade", gaps))


def ingest_audit_run(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """The whole data-quality audit of codes, labels and standardisation.

    Every audit table is stored; returns the row count of each.
    """
    root = (output_dir or output_root(spark, source_dir)).rstrip("/") + "/ingest_audit"
    p = Pipeline(spark, source_dir)
    resolved_path = f"{root}/resolved_catch"
    resolved_schema = schemas.RESOLVED_CATCH
    write_table(p.resolved, resolved_path)
    resolved = read_stored(spark, resolved_path, resolved_schema)
    outside = audits.catch_outside_trade(resolved, p.trade)
    outputs = {
        "code_cardinality": audits.code_cardinality(p.trade, p.catch),
        "code_coverage": audits.code_coverage(p.trade, p.catch),
        "unresolved_zones": audits.unresolved_zones(resolved),
        "missing_standard_code": audits.missing_standard_code(resolved),
        "missing_standard_name": audits.missing_standard_name(resolved),
        "catch_outside_trade": outside,
        "zones_outside_trade": audits.zones_outside_trade(outside),
        "country_pattern_check": countries.country_pattern_check(p.countries),
    }
    stored = {"resolved_catch": resolved_path}
    stored.update(write_tables(outputs, root))
    return _summarise(spark, stored)
