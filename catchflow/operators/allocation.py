"""From raw catch to allocated trade.

``clean_production``  totals catch by year, fleet, species and sovereign zone
                      and tags each total domestic or foreign;
``zone_shares``       gives each zone its fraction of a (year, fleet, species)
                      catch;
``allocate_trade``    fans each marine capture trade record out over those
                      zones, multiplying its weight by the share;
``fishmeal_flows``    keeps allocated fishmeal, with the catch zone as source.

Missing values follow explicit rules: catch totals are strict (one missing
weight voids the total and every share of its group), join keys match null to
null, and a trade record without any share is kept once with a null weight.

Scale notes.  Raw catch is pre-aggregated on (year, flag, species, label)
before anything joins it, so hot keys are combined map-side and the label
lookup meets one row per distinct combination instead of one per record.
The total and the share window are then computed over a single exchange on
(year, flag, species).  The share table has one row per (year, flag, species)
with its zones in an array, so that the join never multiplies rows; they are
spread over the zones after it.  It is stored once and counted.  Within the
broadcast limit trade is not shuffled for allocation; beyond it both sides are,
and adaptive execution splits the partitions of keys that hold much trade.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catchflow import schemas
from catchflow.functions.sums import exact_sum, lenient_sum, strict_sum, strict_sum_parts, sum_of_parts
from catchflow.functions.tags import FISHMEAL_HS6, tag_domestic_foreign, tag_fishmeal
from catchflow.operators.lookups import BROADCAST_ROW_LIMIT, SizedLookup, checked_broadcast, join_lookup, sized_lookup
from catchflow.session import shared_folder

SHARE_KEYS = ("year", "prod_iso3", "sciname")
TRADE_KEYS = ("year", "source_country_iso3c", "sciname")
# The same keys without nulls, and a part that splits keys with much trade, in tables that are stored by key.
STORED_KEYS = ("_k_year", "_k_flag", "_k_sciname", "_k_part")
KEY_PARTS = 16
ZONE_COLUMNS = ("zone_iso3", "zone_name", "dwf", "prop_by_catch_eez")
MARINE = "marine"
CAPTURE = "capture"


def label_totals(catch: DataFrame) -> DataFrame:
    """Partial catch totals per (year, flag, species, zone label).

    Columns: ``year, country_iso3_alpha, sciname, eez`` and the partial state
    of a strict sum.  Aggregating before anything else combines hot keys
    map-side; the distinct labels for zone matching are found by the same
    aggregation, in a scan of the label column alone.
    """
    return catch.groupBy("year", "country_iso3_alpha", "sciname", "eez").agg(*strict_sum_parts("live_weight_t"))


def clean_production(totals: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Catch totals per (year, prod_iso3, sciname, zone_iso3, zone_name).

    ``totals`` is :func:`label_totals` of the ingested catch; ``dictionary``
    maps each label to its standardised zone
    (:func:`catchflow.operators.countries.zone_dictionary`).  Null is an
    ordinary key value.  The total is null if any weight in the group is null.
    Repeated content under another record id counts again.
    """
    lookup = dictionary.select(F.col("label").alias("_label"), "zone_iso3", "zone_name")
    zoned = totals.join(lookup, F.col("eez") == F.col("_label"), "left")
    zoned = zoned.withColumnRenamed("country_iso3_alpha", "prod_iso3")
    # One exchange on the share keys serves this aggregate and the share window.
    zoned = zoned.repartition(*SHARE_KEYS)
    grouped = zoned.groupBy(*SHARE_KEYS, "zone_iso3", "zone_name").agg(
        sum_of_parts().alias("live_weight_t")
    )
    return grouped.select(
        *SHARE_KEYS,
        "zone_iso3",
        "zone_name",
        F.lit("capture").alias("prod_method"),
        F.lit("marine").alias("habitat"),
        "live_weight_t",
        tag_domestic_foreign("zone_iso3", "prod_iso3").alias("dwf"),
    )


def zone_shares(clean: DataFrame) -> DataFrame:
    """Each clean row's fraction of its (year, prod_iso3, sciname) total.

    Null when the group total has a null term, when it is zero, or when the
    row's own weight is null.  Within a group the shares are all null or sum
    to one.  No zone or domestic/foreign filter may precede this step: it
    would change the denominators.
    """
    group = Window.partitionBy(*SHARE_KEYS)
    weight = F.col("live_weight_t")
    complete = F.count(weight).over(group) == F.count(F.lit(1)).over(group)
    share = F.when(complete, F.try_divide(weight, exact_sum(weight, group)))
    return clean.select(*SHARE_KEYS, "zone_iso3", "zone_name", "dwf", share.alias("prop_by_catch_eez"))


def marine_capture(trade: DataFrame) -> DataFrame:
    """Trade rows of wild marine catch, the only trade the catch data covers."""
    return trade.filter((F.col("habitat") == MARINE) & (F.col("method") == CAPTURE))


def share_lookup(shares: DataFrame | SizedLookup, max_rows: int = BROADCAST_ROW_LIMIT) -> SizedLookup:
    """The share table stored once, one row per key with its zones in ``_zones``, ready to be joined to trade.

    Its size follows the (year, flag, species) combinations that were caught.
    A key has at most one zone per country.  Passing an already sized lookup
    returns it unchanged.
    """
    if isinstance(shares, SizedLookup):
        return shares
    keyed = shares.groupBy(
        F.col("year").alias("_s_year"),
        F.col("prod_iso3").alias("_s_flag"),
        F.col("sciname").alias("_s_sciname"),
    ).agg(F.sort_array(F.collect_list(F.struct(*ZONE_COLUMNS))).alias("_zones"))
    return sized_lookup(keyed, max_rows)


def _stored_keys(year: str, flag: str, species: str, part: Column) -> dict[str, Column]:
    # Ingest leaves no empty text, so it can stand for a missing code.
    columns = (F.coalesce(year, F.lit(-1)), F.coalesce(flag, F.lit("")), F.coalesce(species, F.lit("")), part)
    return dict(zip(STORED_KEYS, columns))


def stored_by_key(eligible: DataFrame, shares: SizedLookup) -> tuple[DataFrame, SizedLookup]:
    """Trade and shares stored in buckets of their common keys, so that later joins and sums shuffle neither.

    Worth its cost when several reports follow.  Shares that are broadcast need
    no buckets, so both are then returned unchanged.  A key with more trade than
    a bucket holds on average is spread over ``KEY_PARTS`` buckets, and its
    shares are repeated in each.
    """
    if shares.fits:
        return eligible, shares
    spark = eligible.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Fewer keys than buckets can be that large.
    large = checked_broadcast(eligible.groupBy(*[F.col(k).alias(f"_large_{k}") for k in TRADE_KEYS]).agg(
        F.count("*").alias("_large")).where(F.col("_large") > eligible.count() / buckets))

    def marked(rows: DataFrame, keys: tuple[str, ...]) -> DataFrame:
        same = [F.col(k).eqNullSafe(F.col(f"_large_{t}")) for k, t in zip(keys, TRADE_KEYS)]
        return rows.join(large, reduce(Column.__and__, same), "left").drop(*[f"_large_{t}" for t in TRADE_KEYS])

    is_large, share_keys = F.col("_large").isNotNull(), ("_s_year", "_s_flag", "_s_sciname")
    part = F.pmod(F.xxhash64("exporter_iso3c", "importer_iso3c", "hs6", "live_weight_t"), F.lit(KEY_PARTS)).cast("int")
    parts = F.explode(F.sequence(F.lit(0), F.when(is_large, KEY_PARTS - 1).otherwise(0)))
    tables = {
        "trade": marked(eligible, TRADE_KEYS).withColumns(
            _stored_keys(*TRADE_KEYS, F.when(is_large, part).otherwise(0))).drop("_large"),
        "shares": marked(shares.table, share_keys).withColumn("_s_part", parts).withColumns(
            _stored_keys(*share_keys, F.col("_s_part"))).drop("_s_part", "_large"),
    }
    name = f"by_key_{uuid.uuid4().hex}"
    for table, rows in tables.items():
        rows.repartition(buckets, *STORED_KEYS).write.bucketBy(buckets, *STORED_KEYS).option(
            "path", f"{shared_folder(spark)}/{name}/{table}").saveAsTable(f"{name}_{table}")
    lookup = spark.table(f"{name}_shares").withColumnsRenamed({k: f"_s{k}" for k in STORED_KEYS})
    return spark.table(f"{name}_trade"), SizedLookup(lookup, shares.rows, 0)


def group_keys(eligible: DataFrame) -> list[str]:
    """The share keys of trade; trade stored by key is summed within its buckets."""
    return [*TRADE_KEYS, *(k for k in STORED_KEYS if k in eligible.columns)]


def _own_columns(joined: DataFrame) -> list[str]:
    return [c for c in joined.columns if not c.startswith(("_s_", "_k_")) and c != "_zones"]


def _over_zones(joined: DataFrame) -> DataFrame:
    """One row per zone of each joined row; a row without any share stays once, with null zone columns."""
    kept = _own_columns(joined)
    return joined.select(*kept, F.explode_outer("_zones").alias("_zone")).select(*kept, "_zone.*")


def _share_condition(lookup: DataFrame):
    if "_s_k_year" in lookup.columns:
        return reduce(Column.__and__, [F.col(k) == lookup[f"_s{k}"] for k in STORED_KEYS])
    return (
        F.col("year").eqNullSafe(lookup["_s_year"])
        & F.col("source_country_iso3c").eqNullSafe(lookup["_s_flag"])
        & F.col("sciname").eqNullSafe(lookup["_s_sciname"])
    )


def allocate_trade(eligible: DataFrame, shares: DataFrame | SizedLookup, by_year: bool = False) -> DataFrame:
    """Split each eligible trade row over the zones of its (year, flag, species).

    One output row per (trade row, share row) pair, the weight replaced by
    weight x share; keys match null to null.  A trade row without any share
    appears once with null zone columns and a null weight.  Duplicate trade
    rows stay duplicated.  ``eligible`` is record-level trade as scanned.  With
    ``by_year`` the rows are ready to be stored by year: trade of a year is
    brought together before it meets broadcast shares.  After a join by shuffle
    each row holds all zones of its key, so rows stay where the join left them.
    """
    lookup = share_lookup(shares)
    if by_year and lookup.fits:
        # In the order of their keys rows repeat the same zones and shares, which files hold in less space.
        gathered = eligible.hint("rebalance", "year").sortWithinPartitions(*TRADE_KEYS)
        joined = join_lookup(gathered, lookup, _share_condition, "left")
    else:
        joined = join_lookup(eligible, lookup, _share_condition, "left", spread_fact=True)
    allocated = _over_zones(joined).withColumn("live_weight_t", F.col("live_weight_t") * F.col("prop_by_catch_eez"))
    return allocated.select(*schemas.names(schemas.ALLOCATED_TRADE))


def allocated_totals(eligible: DataFrame, shares: DataFrame | SizedLookup,
                     by: tuple[str, ...] | list[str] = (), strict: bool = False) -> DataFrame:
    """Allocated tonnage of trade rows grouped by (year, flag, species, *by).

    Allocation is linear, so summing trade weights per key *before* the
    fan-out and multiplying each sum by the shares gives the totals of
    allocating every record and summing afterwards, with one joined row per
    key and zone instead of one per record and zone.  Reports that only need
    sums therefore never materialise the record-level fan-out.

    With ``strict`` a key's sum is null when one of its weights is null, so a
    strict report sum over the result stays strict; otherwise nulls are
    skipped.  Trade stored by key gives several rows a key, one for each of its
    parts.  Keys without any share keep one row with null zone columns and
    a null weight, as unmatched records do.  The result has the columns of
    allocated trade that the grouping keeps.
    """
    weight = strict_sum("live_weight_t") if strict else lenient_sum("live_weight_t")
    summed = eligible.groupBy(*group_keys(eligible), *by).agg(weight.alias("_trade_t"))
    joined = _over_zones(join_lookup(summed, share_lookup(shares), _share_condition, "left"))
    return joined.select(
        *TRADE_KEYS, *by,
        (F.col("_trade_t") * F.col("prop_by_catch_eez")).alias("live_weight_t"),
        *ZONE_COLUMNS,
    )


def unmatched_trade(eligible: DataFrame, shares: DataFrame | SizedLookup) -> DataFrame:
    """Eligible trade rows that no share covers; allocation loses their weight."""
    rows = join_lookup(eligible, share_lookup(shares), _share_condition, "left_anti", spread_fact=True)
    return rows.select(*_own_columns(rows))


def allocation_fanout(eligible: DataFrame, shares: DataFrame | SizedLookup) -> DataFrame:
    """Distribution of the number of zones a trade row is split across.

    ``(k, n_trade_rows, trade_t)``: k is 0 for unmatched rows; trade_t sums
    the rows' own weights, ignoring nulls.
    """
    joined = join_lookup(eligible, share_lookup(shares), _share_condition, "left", spread_fact=True)
    k = F.coalesce(F.array_size("_zones"), F.lit(0)).cast("bigint")
    return joined.groupBy(k.alias("k")).agg(
        F.count(F.lit(1)).alias("n_trade_rows"),
        lenient_sum("live_weight_t").alias("trade_t"),
    )


def balance_terms(eligible: DataFrame, shares: DataFrame | SizedLookup) -> DataFrame:
    """Original, allocated and lost weight of eligible trade per (year, flag, species).

    Trade is read once and summed before it meets the shares; trade stored by
    key gives several rows a key.  ``rows`` and
    ``known`` count all records and those with a weight, ``split_rows`` the
    rows that allocation makes of them.  ``split_t`` is null if a share is
    missing, ``lost_t`` is the weight of trade without any share.
    """
    weight = F.col("live_weight_t")
    summed = eligible.groupBy(*group_keys(eligible)).agg(
        lenient_sum(weight).alias("original_t"), F.count("*").alias("rows"),
        F.count(weight).alias("known"))
    joined = join_lookup(summed, share_lookup(shares), _share_condition, "left")
    share = F.aggregate("_zones", F.lit(0.0), lambda total, zone: total + zone["prop_by_catch_eez"])
    zones = F.coalesce(F.array_size("_zones"), F.lit(1))
    return joined.select(*TRADE_KEYS, "original_t", "rows", "known", (F.col("original_t") * share).alias("split_t"),
                         (F.col("rows") * zones).alias("split_rows"),
                         F.when(F.col("_zones").isNull(), F.col("original_t")).otherwise(0.0).alias("lost_t"))


def share_terms(eligible: DataFrame, shares: DataFrame | SizedLookup) -> DataFrame:
    """Weight of eligible trade per (year, flag, species), ignoring nulls, and whether a known share covers it."""
    summed = eligible.groupBy(*group_keys(eligible)).agg(lenient_sum("live_weight_t").alias("original_t"))
    joined = join_lookup(summed, share_lookup(shares), _share_condition, "left")
    covered = F.coalesce(F.exists("_zones", lambda zone: zone["prop_by_catch_eez"].isNotNull()), F.lit(False))
    return joined.select(*TRADE_KEYS, "original_t", covered.alias("covered"))


def weighed_by_share(summed: DataFrame, shares: DataFrame | SizedLookup) -> DataFrame:
    """Trade summed by the share keys, one row for each zone of its key with the zone's columns."""
    return _over_zones(join_lookup(summed, share_lookup(shares), _share_condition, "left"))


def foreign_caught_totals(eligible: DataFrame, shares: DataFrame | SizedLookup, by: list[str]) -> DataFrame:
    """Trade per (year, flag, species, *by): its own weight and the part that was caught in foreign zones.

    ``original_t`` and ``foreign_t`` ignore missing weights; ``foreign_t`` is
    null or 0 where no foreign catch is known.  Trade is not spread over zones.
    """
    summed = eligible.groupBy(*group_keys(eligible), *by).agg(exact_sum("live_weight_t").alias("original_t"))
    joined = join_lookup(summed, share_lookup(shares), _share_condition, "left")
    foreign = F.filter("_zones", lambda zone: (zone["dwf"] == "foreign") & zone["prop_by_catch_eez"].isNotNull())
    share = F.aggregate(foreign, F.lit(0.0), lambda total, zone: total + zone["prop_by_catch_eez"])
    return joined.select(*TRADE_KEYS, *by, "original_t", (F.col("original_t") * share).alias("foreign_t"))


def fishmeal_flows(allocated: DataFrame, hs6: str = FISHMEAL_HS6) -> DataFrame:
    """Allocated fishmeal rows, with the catch zone as the source of the flow."""
    rows = allocated.filter(F.col("hs6") == hs6)
    columns = []
    for name in schemas.names(schemas.FISHMEAL_FLOWS):
        if name == "source_country_iso3c":
            columns.append(F.col("zone_iso3").alias(name))
        elif name == "food_or_fmfo":
            columns.append(tag_fishmeal("hs6", hs6).alias(name))
        else:
            columns.append(F.col(name))
    return rows.select(*columns)


def with_product_tag(allocated: DataFrame, hs6: str = FISHMEAL_HS6) -> DataFrame:
    """Allocated rows with ``food_or_fmfo``: fishmeal, nonfishmeal or null."""
    return allocated.withColumn("food_or_fmfo", tag_fishmeal("hs6", hs6))
