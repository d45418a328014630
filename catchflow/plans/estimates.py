"""What catch and trade together say where a direct match is missing or uncertain."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catchflow import schemas
from catchflow.functions.sums import exact_sum, lenient_sum, strict_sum
from catchflow.functions.tags import FISHMEAL_HS6
from catchflow.operators.allocation import SHARE_KEYS, TRADE_KEYS, ZONE_COLUMNS, share_lookup, weighed_by_share
from catchflow.operators.lookups import join_lookup, sized_lookup

HIGH_SEAS = "high seas"
FIRST_YEAR, LAST_YEAR = 2010, 2020
# A trend or deviation below this part of the largest term is rounding error.
TREND_ROUNDING = 1e-9
DEVIATION_ROUNDING = 1e-6


def rescued_trade(eligible: DataFrame, shares: DataFrame) -> DataFrame:
    """Trade without a known share in its own year, allocated by the nearest year that has one.

    Of two equally near years the earlier is taken.  ``share_year`` names it.
    Trade whose fleet never caught the species keeps its weight in one row,
    with null zone columns and ``share_year``.

    All years of a fleet and species stand in one lookup row, at most one
    entry per year and country, so trade is joined once.
    """
    known = shares.where(F.col("prop_by_catch_eez").isNotNull())
    yearly = known.groupBy(*SHARE_KEYS).agg(F.sort_array(F.collect_list(F.struct(*ZONE_COLUMNS))).alias("zones"))
    by_fleet = yearly.groupBy(F.col("prod_iso3").alias("_s_flag"), F.col("sciname").alias("_s_sciname")).agg(
        F.collect_list(F.struct("year", "zones")).alias("_years"))

    def same_fleet(lookup: DataFrame):
        return (F.col("source_country_iso3c").eqNullSafe(lookup["_s_flag"])
                & F.col("sciname").eqNullSafe(lookup["_s_sciname"]))

    joined = join_lookup(eligible, sized_lookup(by_fleet), same_fleet, "left", spread_fact=True)
    own_year = F.exists("_years", lambda x: x["year"].eqNullSafe(F.col("year")))
    dated = F.filter("_years", lambda x: x["year"].isNotNull())
    nearest = F.array_min(F.transform(dated, lambda x: F.struct(
        F.abs(x["year"] - F.col("year")).alias("away"), x["year"].alias("year"), x["zones"].alias("zones"))))
    found = joined.where(~F.coalesce(own_year, F.lit(False))).withColumn("_nearest", nearest)
    rows = found.select(*schemas.names(schemas.TRADE), F.col("_nearest.year").alias("share_year"),
                        F.explode_outer("_nearest.zones").alias("_zone"))
    share = F.when(F.col("share_year").isNull(), 1.0).otherwise(F.col("_zone.prop_by_catch_eez"))
    return rows.withColumn("live_weight_t", F.col("live_weight_t") * share).select(
        *schemas.names(schemas.TRADE), "_zone.*", "share_year")


def zone_trade_uncertainty(eligible: DataFrame, shares: DataFrame) -> DataFrame:
    """Expected yearly tonnage from every zone, and its standard deviation.

    A share is taken as the probability that a whole trade record comes from
    the zone, independently of all others.  A record of weight w and
    probability p then adds w p to the expectation and w w p (1 - p) to the
    variance, so trade is summed per fleet, species and year before it is
    spread over zones.
    """
    zones = shares.where(F.col("prop_by_catch_eez").isNotNull()).groupBy(*SHARE_KEYS, "zone_iso3").agg(
        exact_sum("prop_by_catch_eez").alias("prop_by_catch_eez"))
    text = F.lit(None).cast("string")
    lookup = share_lookup(zones.withColumns({"zone_name": text, "dwf": text}))
    weight = F.col("live_weight_t")
    summed = eligible.groupBy(*TRADE_KEYS).agg(
        F.count("*").alias("records"), exact_sum(weight).alias("tonnes"), exact_sum(weight * weight).alias("squares"))
    share = F.col("prop_by_catch_eez")
    totals = weighed_by_share(summed, lookup).where(share.isNotNull()).groupBy("year", "zone_iso3").agg(
        F.sum(F.when(share > 0, F.col("records")).otherwise(0)).alias("n_records"),
        lenient_sum(F.col("tonnes") * share).alias("expected_t"),
        lenient_sum(F.col("squares") * share * F.greatest(1 - share, F.lit(0.0))).alias("variance"))
    deviation = F.sqrt("variance")
    return totals.select("year", "zone_iso3", "n_records", "expected_t", F.when(
        deviation < DEVIATION_ROUNDING * F.col("expected_t"), 0.0).otherwise(deviation).alias("sd_t"))


def displaced_local_catch(clean: DataFrame, first: int = FIRST_YEAR, last: int = LAST_YEAR) -> DataFrame:
    """Zones and species that both local and foreign fleets catch, with the trend of each side.

    A trend is the slope of the least-squares line through the totals of all
    years from ``first`` to ``last``; a year without catch counts as 0.
    """
    middle, count = (first + last) / 2, last - first + 1
    spread = count * (count * count - 1) / 12
    rows = clean.where(F.col("year").between(first, last) & F.col("zone_iso3").isNotNull() & F.col("sciname").isNotNull())
    sides = {"local": "domestic", "foreign": "foreign"}
    yearly = rows.groupBy("zone_iso3", "sciname", "year").agg(
        *[lenient_sum(F.when(F.col("dwf") == tag, F.col("live_weight_t"))).alias(side) for side, tag in sides.items()],
        *[F.count_if(F.col("dwf") == tag).alias(f"{side}_rows") for side, tag in sides.items()])
    totals = yearly.groupBy("zone_iso3", "sciname").agg(
        *[F.sum(f"{side}_rows").alias(f"{side}_rows") for side in sides],
        *[exact_sum(side).alias(f"{side}_t") for side in sides],
        *[(exact_sum((F.col("year") - middle) * F.col(side)) / spread).alias(f"{side}_slope") for side in sides],
        *[F.max(F.abs(side)).alias(f"{side}_most") for side in sides])
    trends = {f"{side}_trend": F.when(F.abs(f"{side}_slope") < TREND_ROUNDING * F.col(f"{side}_most"), 0.0).otherwise(
        F.col(f"{side}_slope")) for side in sides}
    both = totals.where("local_rows > 0 and foreign_rows > 0").withColumns(trends)
    return both.select("zone_iso3", "sciname", "local_t", "foreign_t", *trends,
                       ((F.col("local_trend") < 0) & (F.col("foreign_trend") > 0)).alias("displaced"))


def high_seas_shares(catch: DataFrame) -> DataFrame:
    """Catch on the high seas per year, fleet and species, and its part of their catch in all zones."""
    weight = F.col("live_weight_t")
    on_high_seas = F.coalesce(F.lower("eez") == HIGH_SEAS, F.lit(False))
    groups = catch.groupBy("year", F.col("country_iso3_alpha").alias("prod_iso3"), "sciname").agg(
        F.count_if(on_high_seas).alias("records"), lenient_sum(F.when(on_high_seas, weight)).alias("caught_t"),
        strict_sum(weight).alias("all_t"))
    return groups.where("records > 0").select(*SHARE_KEYS, "caught_t", F.try_divide("caught_t", "all_t").alias("high_seas_share"))


def high_seas_trade(eligible: DataFrame, caught: DataFrame) -> DataFrame:
    """Groups of :func:`high_seas_shares` with their trade by exporter, importer and product, as it is expected from the high seas.

    A group without trade stays once, with null weight.
    """
    fishmeal = F.coalesce(F.col("hs6") == FISHMEAL_HS6, F.lit(False))
    summed = eligible.groupBy(*[F.col(k).alias(f"_{k}") for k in TRADE_KEYS], "exporter_iso3c", "importer_iso3c",
                              fishmeal.alias("is_fishmeal")).agg(exact_sum("live_weight_t").alias("_trade_t"))
    condition = None
    for own, other in zip(SHARE_KEYS, TRADE_KEYS):
        term = F.col(own).eqNullSafe(F.col(f"_{other}"))
        condition = term if condition is None else condition & term
    return caught.join(summed, condition, "left").select(
        *caught.columns, "exporter_iso3c", "importer_iso3c", "is_fishmeal", F.col(f"_{TRADE_KEYS[0]}").isNotNull().alias("traded"),
        (F.col("_trade_t") * F.col("high_seas_share")).alias("live_weight_t"))


def high_seas_fate(trade: DataFrame) -> DataFrame:
    """How much of each group's high-seas catch was traded, sold abroad and made into fishmeal.

    ``trade`` is :func:`high_seas_trade`.  The three are null where the
    high-seas part of the catch is unknown.
    """
    weight = F.col("live_weight_t")
    measures = {"traded_t": weight, "abroad_t": F.when(F.col("prod_iso3") != F.col("importer_iso3c"), weight),
                "fishmeal_t": F.when(F.col("is_fishmeal"), weight)}
    totals = trade.groupBy(*SHARE_KEYS, "caught_t", "high_seas_share").agg(*[lenient_sum(v).alias(k) for k, v in measures.items()])
    known = F.col("high_seas_share").isNotNull()
    return totals.select(*SHARE_KEYS, "caught_t", "high_seas_share", *[F.when(known, F.col(m)).alias(m) for m in measures])
