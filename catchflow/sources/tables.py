"""Parquet tables of one source folder, read with declared schemas.

A source folder holds ``catch_records``, ``trade_records``, ``species_names``,
``product_taxa`` and ``country_names`` as ``<name>.parquet``.  Parquet binds a
declared schema by column name, so the readers are immune to column order.

The catch and trade readers accept optional scopes (years, flags, species,
and for trade also product codes and the wild-marine restriction).
They are applied to the stored columns before any other work, so Spark pushes
them into the Parquet scan; they are exact because the ingest rules never turn
a real code into another real code.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catchflow import schemas
from catchflow.sources.ingest import normalize_catch, normalize_trade
from catchflow.functions.text import WHITESPACE


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def _scope_trade(df: DataFrame, years, flags, species, products=None, marine_capture=False) -> DataFrame:
    if marine_capture:
        df = df.filter((F.col("habitat") == "marine") & (F.col("method") == "capture"))
    if products is not None:
        df = df.filter(F.col("hs6").isin(list(products)))
    if years is not None:
        df = df.filter(F.col("year").isin(list(years)))
    if flags is not None:
        df = df.filter(F.col("source_country_iso3c").isin(list(flags)))
    if species is not None:
        df = df.filter(F.col("sciname").isin(list(species)))
    return df


def _scope_catch(df: DataFrame, years, flags, species) -> DataFrame:
    # Catch text is trimmed on ingest, so compare the trimmed stored value.
    if years is not None:
        df = df.filter(F.col("year").isin(list(years)))
    if flags is not None:
        df = df.filter(F.trim("country_iso3_alpha", F.lit(WHITESPACE)).isin(list(flags)))
    if species is not None:
        df = df.filter(F.trim("sciname", F.lit(WHITESPACE)).isin(list(species)))
    return df


def read_catch(spark: SparkSession, source_dir: str, years: Iterable[int] | None = None,
               flags: Iterable[str] | None = None,
               species: Iterable[str] | None = None) -> DataFrame:
    """Catch records under the production ingest rules."""
    raw = spark.read.schema(schemas.CATCH).parquet(table_path(source_dir, "catch_records"))
    return normalize_catch(_scope_catch(raw, years, flags, species))


def read_trade(spark: SparkSession, source_dir: str, years: Iterable[int] | None = None,
               flags: Iterable[str] | None = None,
               species: Iterable[str] | None = None,
               products: Iterable[str] | None = None,
               marine_capture: bool = False) -> DataFrame:
    """Trade records under the trade ingest rules.

    ``products`` keeps the given product codes; ``marine_capture`` keeps wild
    marine catch only.  Both are exact on the stored text.
    """
    raw = spark.read.schema(schemas.TRADE).parquet(table_path(source_dir, "trade_records"))
    return normalize_trade(_scope_trade(raw, years, flags, species, products, marine_capture))


def read_countries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Country table: iso3, English name and a search pattern per country."""
    return spark.read.schema(schemas.COUNTRIES).parquet(table_path(source_dir, "country_names"))


def read_species(spark: SparkSession, source_dir: str) -> DataFrame:
    """Species names table, with its surrogate key."""
    return spark.read.schema(schemas.SPECIES).parquet(table_path(source_dir, "species_names"))


def read_taxa(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product-to-species table, with its surrogate key."""
    return spark.read.schema(schemas.TAXA).parquet(table_path(source_dir, "product_taxa"))
