"""Every job agrees with its plain-SQL restatement run by DuckDB.

The SQL rebuilds each stage row by row in another engine, so agreement checks
the Spark plans (pre-aggregation, scoping, null-safe joins, window shares)
against a straightforward reading of the rules.  Both the smallest sample and
the odd sample (nulls, repeated rows, repeated keys) are used.
"""

from __future__ import annotations

import duckdb
import pytest

from catchflow.plans import jobs, sql_statements
from matching import differences

TABLES = ("catch_records", "trade_records", "species_names", "product_taxa", "country_names")

CASES = {
    "production_ingest": sql_statements.PRODUCTION_INGEST,
    "trade_ingest": sql_statements.TRADE_INGEST,
    "taxa_codes_extract": sql_statements.TAXA_CODES_EXTRACT,
    "normalize_taxa_codes": sql_statements.NORMALIZE_TAXA_CODES,
    "species_extract": sql_statements.SPECIES_EXTRACT,
    "split_zone_label": sql_statements.SPLIT_ZONE_LABEL,
    "country_name_to_iso3": sql_statements.COUNTRY_NAME_TO_ISO3,
    "resolve_zones": sql_statements.RESOLVE_ZONES,
    "clean_production": sql_statements.CLEAN_PRODUCTION,
    "zone_shares": sql_statements.ZONE_SHARES,
    "allocate_trade": sql_statements.ALLOCATE_TRADE,
    "unmatched_trade": sql_statements.UNMATCHED_TRADE,
    "fishmeal_flows": sql_statements.FISHMEAL_FLOWS,
    "allocation_fanout_counts": sql_statements.ALLOCATION_FANOUT_COUNTS,
    "attach_common_name": sql_statements.ATTACH_COMMON_NAME,
    "iso3_to_country_name": sql_statements.ISO3_TO_COUNTRY_NAME,
    "territory_to_sovereign": sql_statements.TERRITORY_TO_SOVEREIGN,
    "recode_taiwan": sql_statements.RECODE_TAIWAN,
    "merge_luxembourg": sql_statements.MERGE_LUXEMBOURG,
    "bucket_nei": sql_statements.BUCKET_NEI,
    "canonical_country_name": sql_statements.CANONICAL_COUNTRY_NAME,
    "standardize_countries": sql_statements.STANDARDIZE_COUNTRIES,
    "trade_role_codes": sql_statements.TRADE_ROLE_CODES,
    "landings_by_year": sql_statements.LANDINGS_BY_YEAR,
    "landings_by_flag_year": sql_statements.LANDINGS_BY_FLAG_YEAR,
    "mean_foreign_by_zone": sql_statements.MEAN_FOREIGN_BY_ZONE,
    "mean_foreign_by_flag": sql_statements.MEAN_FOREIGN_BY_FLAG,
    "foreign_series_by_zone": sql_statements.FOREIGN_SERIES_BY_ZONE,
    "foreign_series_by_species": sql_statements.FOREIGN_SERIES_BY_SPECIES,
    "low_catch_counts": sql_statements.LOW_CATCH_COUNTS,
    "fleet_zone_matrix": sql_statements.FLEET_ZONE_MATRIX,
    "catch_by_flag_species_year": sql_statements.CATCH_BY_FLAG_SPECIES_YEAR,
    "top_foreign_species": sql_statements.TOP_FOREIGN_SPECIES,
    "top_foreign_species_by_flag_year": sql_statements.TOP_FOREIGN_SPECIES_BY_FLAG_YEAR,
    "fleet_flows_by_flag": sql_statements.FLEET_FLOWS_BY_FLAG,
    "fleet_flows_by_zone": sql_statements.FLEET_FLOWS_BY_ZONE,
    "zone_flows": sql_statements.ZONE_FLOWS,
    "zone_flows_in_period": sql_statements.ZONE_FLOWS_IN_PERIOD,
    "flow_edges": sql_statements.FLOW_EDGES,
    "zone_flow_edges": sql_statements.ZONE_FLOW_EDGES,
    "mass_balance": sql_statements.MASS_BALANCE,
    "mass_balance_by_flag_year": sql_statements.MASS_BALANCE_BY_FLAG_YEAR,
    "fishmeal_by_year": sql_statements.FISHMEAL_BY_YEAR,
    "top_fishmeal_zones": sql_statements.TOP_FISHMEAL_ZONES,
    "top_fishmeal_importers": sql_statements.TOP_FISHMEAL_IMPORTERS,
    "fishmeal_species_top_zones": sql_statements.FISHMEAL_SPECIES_TOP_ZONES,
    "fishmeal_species_watch_zones": sql_statements.FISHMEAL_SPECIES_WATCH_ZONES,
    "fishmeal_species_top_importers": sql_statements.FISHMEAL_SPECIES_TOP_IMPORTERS,
    "fishmeal_species_watch_importers": sql_statements.FISHMEAL_SPECIES_WATCH_IMPORTERS,
    "fishmeal_zones_top_importers": sql_statements.FISHMEAL_ZONES_TOP_IMPORTERS,
    "fishmeal_zones_watch_importers": sql_statements.FISHMEAL_ZONES_WATCH_IMPORTERS,
    "faceted_series": sql_statements.FACETED_SERIES,
    "species_common_name_coverage": sql_statements.SPECIES_COMMON_NAME_COVERAGE,
    "code_cardinality": sql_statements.CODE_CARDINALITY,
    "code_coverage": sql_statements.CODE_COVERAGE,
    "unresolved_zones": sql_statements.UNRESOLVED_ZONES,
    "missing_standard_code": sql_statements.MISSING_STANDARD_CODE,
    "missing_standard_name": sql_statements.MISSING_STANDARD_NAME,
    "label_resolution_summary": sql_statements.LABEL_RESOLUTION_SUMMARY,
    "catch_outside_trade": sql_statements.CATCH_OUTSIDE_TRADE,
    "zones_outside_trade": sql_statements.ZONES_OUTSIDE_TRADE,
    "country_pattern_check": sql_statements.COUNTRY_PATTERN_CHECK,
    "foreign_share_by_flag_year": sql_statements.FOREIGN_SHARE_BY_FLAG_YEAR,
    "unresolved_zone_trade": sql_statements.UNRESOLVED_ZONE_TRADE,
    "consumption_flows": sql_statements.CONSUMPTION_FLOWS,
    "country_profiles": sql_statements.COUNTRY_PROFILES,
    "unmatched_trade_causes": sql_statements.UNMATCHED_TRADE_CAUSES,
    "product_species_check": sql_statements.PRODUCT_SPECIES_CHECK,
    "double_count_audit": sql_statements.DOUBLE_COUNT_AUDIT,
    "publish_allocated_trade": sql_statements.PUBLISH_ALLOCATED_TRADE,
    "rescue_unmatched_trade": sql_statements.RESCUE_UNMATCHED_TRADE,
    "zone_trade_uncertainty": sql_statements.ZONE_TRADE_UNCERTAINTY,
    "displaced_local_catch": sql_statements.DISPLACED_LOCAL_CATCH,
    "high_seas_fate": sql_statements.HIGH_SEAS_FATE,
}


def _duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{source_dir}/{table}.parquet')")
    return con


@pytest.fixture(scope="module")
def small_duck(small_dir):
    return _duck(small_dir)


@pytest.fixture(scope="module")
def odd_duck(odd_dir):
    return _duck(odd_dir)


def _check(spark, source_dir, con, name):
    job = getattr(jobs, name)
    df = job(spark, source_dir)
    relation = con.sql(CASES[name])
    assert list(df.columns) == list(relation.columns)
    problems = differences([tuple(r) for r in df.collect()], relation.fetchall())
    assert not problems, "\n".join(problems)


@pytest.mark.parametrize("name", sorted(CASES))
def test_small_sample(spark, small_dir, small_duck, name):
    _check(spark, small_dir, small_duck, name)


@pytest.mark.parametrize("name", sorted(CASES))
def test_odd_sample(spark, odd_dir, odd_duck, name):
    _check(spark, odd_dir, odd_duck, name)
