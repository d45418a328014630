"""Product codes and species names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catchflow.functions.sums import lenient_sum
from catchflow.functions.text import format_hs_version, pad_hs6


def normalize_taxa_codes(taxa: DataFrame) -> DataFrame:
    """Product-to-species table without its key, with repaired codes.

    ``hs6`` regains a lost leading zero (five-character codes only) and
    ``hs_version`` becomes ``HSnn``.  Repeated rows stay repeated.
    """
    return taxa.select(
        pad_hs6("hs6").alias("hs6"),
        format_hs_version("hs_version").alias("hs_version"),
        F.col("sciname"),
    )


def species_lookup(species: DataFrame) -> DataFrame:
    """Species table without its surrogate key, rows unchanged."""
    return species.select("sciname", "common_name")


def attach_common_name(df: DataFrame, species: DataFrame) -> DataFrame:
    """Add each row's species common name; rows without a name are kept.

    Names compare exactly.  A species listed twice doubles its rows, as any
    left join does; the species table is a fixed-size lookup that Spark
    broadcasts by its own size check.
    """
    lookup = species.select(F.col("sciname").alias("_species"), "common_name")
    joined = df.join(lookup, F.col("sciname") == F.col("_species"), "left")
    return joined.drop("_species")


# Ways a species can lack one clear common name, in the order they are tested.
NOT_LISTED = "not_listed"
LISTED_MORE_THAN_ONCE = "listed_more_than_once"
MISSING_NAME = "missing_name"


def common_name_coverage(flows: DataFrame, species: DataFrame) -> DataFrame:
    """Tonnage per species of ``flows`` whose common name is not clear.

    ``(sciname, live_weight_t, n_names, issue)``: tonnes skip missing weights
    and are 0 over nothing; ``n_names`` counts the species' rows in the name
    table; ``issue`` is ``not_listed`` (no row), ``listed_more_than_once``
    (several rows, which would repeat flows on a name lookup) or
    ``missing_name`` (one row without a name).  Species with one clear name
    are left out.  Both sides are reduced to one row per species before they
    meet, so the join cannot multiply rows.
    """
    tonnage = flows.groupBy("sciname").agg(lenient_sum("live_weight_t").alias("live_weight_t"))
    names = species.groupBy(F.col("sciname").alias("_species")).agg(
        F.count(F.lit(1)).alias("_rows"), F.count("common_name").alias("_named")
    )
    joined = tonnage.join(names, F.col("sciname") == F.col("_species"), "left")
    issue = (
        F.when(F.col("_rows").isNull(), F.lit(NOT_LISTED))
        .when(F.col("_rows") > 1, F.lit(LISTED_MORE_THAN_ONCE))
        .when(F.col("_named") < F.col("_rows"), F.lit(MISSING_NAME))
    )
    result = joined.select(
        "sciname", "live_weight_t", F.coalesce(F.col("_rows"), F.lit(0)).alias("n_names"), issue.alias("issue")
    )
    return result.filter(F.col("issue").isNotNull())
