"""Product code repairs and the species lookup."""

from __future__ import annotations

import pytest

from catchflow.operators.products import attach_common_name, normalize_taxa_codes


@pytest.mark.parametrize(
    "hs6, version, fixed_hs6, fixed_version",
    [
        ("30342", "2", "030342", "HS02"),
        ("230120", "96", "230120", "HS96"),
        ("3021", "02", "3021", "HS02"),
        ("1604141", "HS12", "1604141", "HSHS12"),
        ("03", "7", "03", "HS07"),
        ("HS_UNK", None, "HS_UNK", None),
        (None, "17", None, "HS17"),
    ],
)
def test_taxa_codes(spark, hs6, version, fixed_hs6, fixed_version):
    df = spark.createDataFrame([(1, hs6, version, "gadus morhua")],
                               "record_id long, hs6 string, hs_version string, sciname string")
    row = normalize_taxa_codes(df).collect()[0]
    assert (row.hs6, row.hs_version, row.sciname) == (fixed_hs6, fixed_version, "gadus morhua")


def test_common_names_keep_every_flow(spark):
    flows = spark.createDataFrame([("a",), ("b",), (None,)], "sciname string")
    # Made-up species names; 'a' is listed twice, as real lookups sometimes are.
    species = spark.createDataFrame([("a", "one"), ("a", "uno"), (None, "ghost")], "sciname string, common_name string")
    got = sorted((r.sciname or "", r.common_name or "") for r in attach_common_name(flows, species).collect())
    assert got == [("", ""), ("a", "one"), ("a", "uno"), ("b", "")]
