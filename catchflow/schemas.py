"""Declared schemas of the inputs and of the stored stage tables.

Readers bind these by column name, so extra columns in an extract are ignored
and a reordered extract still loads correctly.
"""

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


CATCH = _schema(
    ("record_id", LongType()),
    ("year", IntegerType()),
    ("country_iso3_alpha", StringType()),
    ("sciname", StringType()),
    ("eez", StringType()),
    ("live_weight_t", DoubleType()),
)

TRADE = _schema(
    ("year", IntegerType()),
    ("source_country_iso3c", StringType()),
    ("exporter_iso3c", StringType()),
    ("importer_iso3c", StringType()),
    ("sciname", StringType()),
    ("hs6", StringType()),
    ("habitat", StringType()),
    ("method", StringType()),
    ("live_weight_t", DoubleType()),
)

SPECIES = _schema(
    ("record_id", LongType()),
    ("sciname", StringType()),
    ("common_name", StringType()),
)

TAXA = _schema(
    ("record_id", LongType()),
    ("hs6", StringType()),
    ("hs_version", StringType()),
    ("sciname", StringType()),
)

COUNTRIES = _schema(
    ("iso3", StringType()),
    ("name", StringType()),
    ("pattern", StringType()),
)

CLEAN_PRODUCTION = _schema(
    ("year", IntegerType()),
    ("prod_iso3", StringType()),
    ("sciname", StringType()),
    ("zone_iso3", StringType()),
    ("zone_name", StringType()),
    ("prod_method", StringType()),
    ("habitat", StringType()),
    ("live_weight_t", DoubleType()),
    ("dwf", StringType()),
)

ALLOCATED_TRADE = StructType(
    TRADE.fields
    + [
        StructField("zone_iso3", StringType(), True),
        StructField("zone_name", StringType(), True),
        StructField("dwf", StringType(), True),
        StructField("prop_by_catch_eez", DoubleType(), True),
    ]
)

FISHMEAL_FLOWS = _schema(
    ("year", IntegerType()),
    ("source_country_iso3c", StringType()),
    ("exporter_iso3c", StringType()),
    ("importer_iso3c", StringType()),
    ("sciname", StringType()),
    ("hs6", StringType()),
    ("habitat", StringType()),
    ("method", StringType()),
    ("live_weight_t", DoubleType()),
    ("zone_name", StringType()),
    ("dwf", StringType()),
    ("prop_by_catch_eez", DoubleType()),
    ("food_or_fmfo", StringType()),
)

CONSUMPTION_FLOWS = _schema(
    ("year", IntegerType()),
    ("sciname", StringType()),
    ("zone_iso3", StringType()),
    ("country_iso3", StringType()),
    ("landed_t", DoubleType()),
    ("imported_t", DoubleType()),
    ("exported_t", DoubleType()),
    ("retained_t", DoubleType()),
)

COUNTRY_PROFILES = _schema(
    ("year", IntegerType()),
    ("country_iso3", StringType()),
    ("home_t", DoubleType()),
    ("distant_t", DoubleType()),
    ("hosted_t", DoubleType()),
    ("exported_t", DoubleType()),
    ("imported_t", DoubleType()),
    ("fishmeal_imported_t", DoubleType()),
    ("foreign_caught_imported_t", DoubleType()),
)

RESCUED_TRADE = StructType(ALLOCATED_TRADE.fields + [StructField("share_year", IntegerType(), True)])

IMPOSSIBLE_PRODUCTS = StructType(TRADE.fields + [StructField("issue", StringType(), True)])

RESOLVED_CATCH = StructType(
    CATCH.fields
    + [StructField(name, StringType(), True) for name in ("zone_code", "zone_code_name", "zone_iso3", "zone_name")]
)
SPECIES_LOOKUP = _schema(("sciname", StringType()), ("common_name", StringType()))
TAXA_LOOKUP = _schema(("hs6", StringType()), ("hs_version", StringType()), ("sciname", StringType()))


def names(schema: StructType) -> list[str]:
    """Column names of a schema, in order."""
    return [f.name for f in schema.fields]
