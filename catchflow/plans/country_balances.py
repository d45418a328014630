"""Catch and trade set side by side for every country.

Both reports turn each row into one entry per country that plays a part in it
(the fleet, the zone, the exporter, the importer) and add the entries up.  Trade
is summed before it meets the catch shares, so the entries number as many as the
combinations of codes, not as the trade records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catchflow.functions.sums import lenient_sum

COUNTRY = "country_iso3"
FLOW_MEASURES = ("landed_t", "imported_t", "exported_t")
PROFILE_MEASURES = ("home_t", "distant_t", "hosted_t", "exported_t", "imported_t", "fishmeal_imported_t",
                    "foreign_caught_imported_t")
# A balance smaller than this part of its largest term is rounding error.
ROUNDING = 1e-6


def _entries(rows: DataFrame, keys: list[str], measures: tuple[str, ...],
             roles: dict[str, dict[str, Column | str]]) -> DataFrame:
    """One row per role of each row: its keys, the country in that role and the measures it adds to."""
    nothing = F.lit(None).cast("double")
    parts = []
    for code, adds in roles.items():
        values = [F.col(adds[m]) if isinstance(adds.get(m), str) else adds.get(m, nothing) for m in measures]
        parts.append(F.struct(F.col(code).alias(COUNTRY), *[v.alias(m) for v, m in zip(values, measures)]))
    return rows.select(*keys, F.inline(F.array(*parts)))


def consumption_flows(clean: DataFrame, imported: DataFrame, exported: DataFrame | None = None) -> DataFrame:
    """What each country keeps of a zone's fish: landings plus imports less exports.

    One row per (year, species, zone, country), null an ordinary value.
    ``imported`` is allocated trade summed by importer and ``exported`` the same
    trade summed by exporter; without ``exported`` the first is summed by both.
    Trade without any catch behind it is left out.  Over all countries the retained fish of a
    zone adds up to its landings, since every export is someone's import; one
    country's may be negative where it exports more than the data lets it have.
    """
    keys = ["year", "sciname", "zone_iso3"]
    landed = _entries(clean, keys, FLOW_MEASURES, {"prod_iso3": {"landed_t": "live_weight_t"}})
    caught = F.col("dwf").isNotNull()
    brought = _entries(imported.where(caught), keys, FLOW_MEASURES, {"importer_iso3c": {"imported_t": "live_weight_t"}})
    exported = imported if exported is None else exported
    sent = _entries(exported.where(caught), keys, FLOW_MEASURES, {"exporter_iso3c": {"exported_t": "live_weight_t"}})
    flows = landed.unionByName(brought).unionByName(sent).groupBy(*keys, COUNTRY).agg(*[lenient_sum(m).alias(m) for m in FLOW_MEASURES])
    kept = F.col("landed_t") + F.col("imported_t") - F.col("exported_t")
    negligible = F.abs(kept) < ROUNDING * F.greatest(*FLOW_MEASURES)
    return flows.withColumn("retained_t", F.when(negligible, 0.0).otherwise(kept))


def country_profiles(clean: DataFrame, traded: DataFrame) -> DataFrame:
    """Each country's yearly catch at home and abroad, foreign catch in its zone, and trade.

    ``traded`` is :func:`catchflow.operators.allocation.foreign_caught_totals`
    by exporter, importer and ``food_or_fmfo``.  A country is listed in every
    year in which it fishes, is fished in or trades; missing codes are not.
    """
    foreign = F.when(F.col("dwf") == "foreign", F.col("live_weight_t"))
    home = F.when(F.col("dwf") == "domestic", F.col("live_weight_t"))
    fishmeal = F.when(F.col("food_or_fmfo") == "fishmeal", F.col("original_t"))
    catch = _entries(clean, ["year"], PROFILE_MEASURES, {
        "prod_iso3": {"home_t": home, "distant_t": foreign},
        "zone_iso3": {"hosted_t": foreign},
    })
    trade = _entries(traded, ["year"], PROFILE_MEASURES, {
        "exporter_iso3c": {"exported_t": "original_t"},
        "importer_iso3c": {"imported_t": "original_t", "fishmeal_imported_t": fishmeal,
                           "foreign_caught_imported_t": "foreign_t"},
    })
    listed = catch.unionByName(trade).where(F.col(COUNTRY).isNotNull())
    return listed.groupBy("year", COUNTRY).agg(*[lenient_sum(m).alias(m) for m in PROFILE_MEASURES])
