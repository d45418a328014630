"""Zone labels, country matching and the standardisation rules, case by case."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from catchflow.operators import countries
from catchflow.plans import jobs
from catchflow.sources import tables


@pytest.fixture(scope="module")
def country_table(spark, small_dir):
    return tables.read_countries(spark, small_dir).cache()


def _labels(spark, values):
    return spark.createDataFrame([(v,) for v in values], "eez string")


def test_split_zone_label_keeps_spaces_and_drops_third_part(spark):
    df = countries.split_zone_label(_labels(spark, ["Guam (USA)", "a (b) (c)", "Peru", "x(", None]))
    got = {r.label: (r.part_a, r.part_b) for r in df.collect()}
    assert got == {
        "Guam (USA)": ("Guam ", "USA"),
        "a (b) (c)": ("a ", "b "),
        "Peru": ("Peru", None),
        "x(": ("x", ""),
    }


@pytest.mark.parametrize(
    "label, code, sovereign",
    [
        ("Peru", "PER", "PER"),
        ("PERU", "PER", "PER"),
        ("Canary Isl. (Spain)", "ESP", "ESP"),
        ("Guam (USA)", "GUM", "USA"),
        ("Guadeloupe and Martinique (France)", "FRA", "FRA"),
        ("US Virgin Isl.", "USA", "USA"),
        ("RÉUNION (FRANCE)", "REU", "FRA"),
        ("High Seas", None, None),
    ],
)
def test_zone_label_resolution(spark, country_table, label, code, sovereign):
    dictionary = countries.zone_dictionary(_labels(spark, [label]), country_table)
    row = dictionary.collect()[0]
    assert (row.zone_code, row.zone_iso3) == (code, sovereign)


def test_null_label_stays_unresolved(spark, country_table):
    catch = spark.createDataFrame([(1, None), (2, "Peru")], "record_id long, eez string")
    dictionary = countries.zone_dictionary(catch, country_table)
    resolved = {r.record_id: r.zone_code for r in countries.resolve_zones(catch, dictionary).collect()}
    assert resolved == {1: None, 2: "PER"}


def test_ambiguous_text_matches_nothing(spark, country_table):
    # Made-up label that names two countries at once.
    labels = spark.createDataFrame([("Peru and Chile",)], "label string")
    row = countries.country_name_to_iso3(labels, country_table).collect()[0]
    assert row.iso3 is None


def test_every_country_name_finds_itself(spark, country_table):
    assert countries.country_pattern_check(country_table).count() == 0


STANDARDISATION_CASES = [
    (None, "Channel Islands", "GBR", "United Kingdom"),
    ("GUM", "Channel Islands", "USA", "United States"),
    ("PYF", "Channel Islands", "GBR", "United Kingdom"),
    (None, "Other Asia, nes", "TWN", "Taiwan"),
    ("LUX", "Luxembourg", "BEL", "Belgium"),
    ("SMR", "San Marino", "NEI", "Other nei"),
    ("AND", "Andorra", "NEI", "Other nei"),
    (None, "US Misc. Pacific Isds", "NEI", "Other nei"),
    ("PER", "Other nei", "NEI", "Other nei"),
    ("SCG", "Other nei", "SCG", "Serbia and Montenegro"),
    ("ZZZ", "Atlantis", "ZZZ", None),
    (None, "Atlantis", None, "Atlantis"),
    ("MSR", "Montserrat", "MSR", "Montserrat"),
    (None, None, None, None),
]


@pytest.mark.parametrize("code, name, std_code, std_name", STANDARDISATION_CASES)
def test_standardisation_rules(spark, country_table, code, name, std_code, std_name):
    # Made-up code and name pairs, one per rule.
    df = spark.createDataFrame([(code, name)], "code string, name string")
    row = countries.standardize_countries(df, "code", "name", country_table).collect()[0]
    assert (row.std_iso3, row.std_name) == (std_code, std_name)


def test_every_territory_folds_into_its_sovereign(spark, country_table):
    expected = {
        "USA": "ASM GUM MNP PRI VIR",
        "GBR": "AIA BMU IOT VGB CYM GIB PCN SHN TCA FLK IMN SGS",
        "FRA": "PYF MYT NCL SPM WLF GUF GLP MTQ MCO REU MAF BLM ATF",
        "CHN": "HKG MAC",
        "NLD": "ABW ANT BES SXM CUW",
        "NZL": "COK NIU TKL",
        "AUS": "NFK CXR CCK HMD",
        "DNK": "GRL FRO",
        "TZA": "EAZ",
        "NOR": "SJM BVT",
    }
    pairs = [(code, sovereign) for sovereign, codes in expected.items() for code in codes.split()]
    assert len(pairs) == 49
    df = spark.createDataFrame([(c, None) for c, _ in pairs], "code string, name string")
    got = {r.code: r.std_iso3 for r in countries.standardize_countries(df, "code", "name", country_table).collect()}
    assert got == dict(pairs)


def test_standardisation_keeps_every_row(spark, country_table):
    df = spark.range(500).select((F.col("id") % 7).cast("string").alias("code"), F.lit(None).cast("string").alias("name"))
    assert countries.standardize_countries(df, "code", "name", country_table).count() == 500


def test_label_resolution_summary_counts_every_row_and_label_once(spark, odd_dir):
    rows = jobs.label_resolution_summary(spark, odd_dir).collect()
    catch = tables.read_catch(spark, odd_dir)
    assert sum(r.catch_rows for r in rows) == catch.count()
    assert sum(r.n_labels for r in rows) == catch.select("eez").where("eez IS NOT NULL").distinct().count()
    assert len({r.path for r in rows}) == len(rows)
