"""Checks of single records: trade without catch, impossible products, repeated records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catchflow.functions.sums import exact_sum, lenient_sum
from catchflow.functions.text import pad_hs6
from catchflow.operators.lookups import checked_broadcast

# Copies of one record that are written out at a time.
COPY_BLOCK = 100_000


def _species_key(name: str) -> Column:
    """A species name without outer white space and in lower case."""
    return F.lower(F.regexp_replace(F.col(name), r"^\s+|\s+$", ""))


def unmatched_trade_causes(unmatched: DataFrame, clean: DataFrame) -> DataFrame:
    """Why the trade of each (year, fleet, species) finds no catch.

    The first that holds: ``missing_key`` (no fleet or species), ``spelling``
    (caught that year under another spelling), ``species_never_caught``,
    ``fleet_never_caught`` (others caught it) or ``other_year``.  Trade is
    summed per key before it meets the catch, which is reduced to the years of
    each fleet and species.
    """
    keys = ["year", "source_country_iso3c", "sciname"]
    trade = unmatched.groupBy(*keys).agg(F.count("*").alias("n_rows"), lenient_sum("live_weight_t").alias("trade_t"))
    # A year inside a struct is compared like any other value when it is null.
    caught = clean.groupBy(F.col("prod_iso3").alias("_flag"), _species_key("sciname").alias("_species")).agg(
        F.collect_set(F.struct("year")).alias("_years"))
    species = clean.select(_species_key("sciname").alias("_any_species")).distinct()
    found = (trade.withColumn("_key", _species_key("sciname"))
             .join(caught, (F.col("source_country_iso3c") == F.col("_flag")) & (F.col("_key") == F.col("_species")), "left")
             .join(species, F.col("_key") == F.col("_any_species"), "left"))
    cause = (F.when(F.col("source_country_iso3c").isNull() | F.col("sciname").isNull(), "missing_key")
             .when(F.array_contains("_years", F.struct("year")), "spelling")
             .when(F.col("_any_species").isNull(), "species_never_caught")
             .when(F.col("_years").isNull(), "fleet_never_caught")
             .otherwise("other_year"))
    return found.select(*keys, cause.alias("cause"), "n_rows", "trade_t")


def impossible_products(trade: DataFrame, taxa: DataFrame) -> DataFrame:
    """Trade records whose product code cannot contain their species, with the ``issue``.

    ``unknown_code``: no revision of the code list has the code;
    ``species_not_listed``: it has, but not with this species.  Records without
    a code or species cannot be checked and are left out.  ``taxa`` has
    repaired codes; a trade code that lost its leading zero is compared with it.
    """
    listed = taxa.groupBy(F.col("hs6").alias("_hs6")).agg(F.collect_set("sciname").alias("_species"))
    joined = trade.where(F.col("hs6").isNotNull() & F.col("sciname").isNotNull()).join(
        checked_broadcast(listed), pad_hs6("hs6") == F.col("_hs6"), "left")
    issue = F.when(F.col("_hs6").isNull(), "unknown_code").when(
        ~F.array_contains("_species", F.col("sciname")), "species_not_listed")
    return joined.select(*trade.columns, issue.alias("issue")).where(F.col("issue").isNotNull())


def product_species_check(failing: DataFrame) -> DataFrame:
    """Rows and tonnes of :func:`impossible_products` per product code and species."""
    return failing.groupBy(pad_hs6("hs6").alias("hs6"), "sciname", "issue").agg(
        F.count("*").alias("n_rows"), lenient_sum("live_weight_t").alias("trade_t"))


def repeated_contents(records: DataFrame) -> DataFrame:
    """Each content that several records share: its columns without ``record_id``, and ``copies``.

    With record ids, ``kept_id`` is the smallest of them.  Copies are counted
    before the shuffle, so a record repeated very often is no hot spot.  As most
    records occur once, tasks first count hashes and hold whole contents only
    where a hash occurs again.
    """
    content = [c for c in records.columns if c != "record_id"]
    content_hash = F.xxhash64(*content)
    again = records.groupBy(content_hash.alias("_hash")).agg(F.count("*").alias("_times")).where("_times > 1").select("_hash")
    records = records.join(checked_broadcast(again), content_hash == F.col("_hash"), "left_semi")
    kept = [F.min("record_id").alias("kept_id")] if "record_id" in records.columns else []
    return records.groupBy(*content).agg(F.count("*").alias("copies"), *kept).where("copies > 1")


def surplus_records(records: DataFrame, repeated: DataFrame) -> DataFrame:
    """All but one of the records of each repeated content.

    Records with ids are looked up, so that the ids to remove are known.
    Those without are written out again from their count, in blocks.
    """
    if "record_id" not in records.columns:
        last = F.col("copies") - 1
        blocks = repeated.withColumn("_from", F.explode(F.sequence(F.lit(1), last, F.lit(COPY_BLOCK))))
        each = F.sequence("_from", F.least(F.col("_from") + COPY_BLOCK - 1, last))
        return blocks.withColumn("_copy", F.explode(each)).select(*records.columns)
    lookup = checked_broadcast(repeated.select(*[F.col(c).alias(f"_{c}") for c in repeated.columns]))
    same = F.col("record_id") != F.col("_kept_id")
    for name in records.columns:
        if name != "record_id":
            same &= F.col(name).eqNullSafe(F.col(f"_{name}"))
    return records.join(lookup, same).select(*records.columns)


def double_count_audit(sources: dict[str, tuple[DataFrame, DataFrame]]) -> DataFrame:
    """Records and tonnes per source and year, and how many of them are surplus copies.

    ``sources`` maps a name to its records and their :func:`repeated_contents`.
    """
    weight, surplus = F.col("live_weight_t"), F.col("copies") - 1
    none, no_tonnes = F.lit(0).cast("bigint"), F.lit(None).cast("double")
    parts = None
    for name, (records, repeated) in sources.items():
        everything = records.groupBy("year").agg(F.count("*").alias("n_rows"), exact_sum(weight).alias("total_t")).select(
            "year", "n_rows", none.alias("surplus_rows"), "total_t", no_tonnes.alias("surplus_t"))
        copies = repeated.select("year", none.alias("n_rows"), surplus.alias("surplus_rows"),
                                 no_tonnes.alias("total_t"), (weight * surplus).alias("surplus_t"))
        part = everything.unionByName(copies).groupBy(F.lit(name).alias("source"), "year").agg(
            F.sum("n_rows").alias("n_rows"), F.sum("surplus_rows").alias("surplus_rows"),
            lenient_sum("total_t").alias("total_t"), lenient_sum("surplus_t").alias("surplus_t"))
        parts = part if parts is None else parts.unionByName(part)
    return parts
