"""Country names, codes and the sovereignty rules for catch zones.

Three jobs live here:

* **Label matching.**  Free-text zone labels are matched against the country
  table's search patterns.  A text resolves to a code only when exactly one
  country's pattern is found in it; no match and an ambiguous match are both
  missing.  Matching is a nested-loop join of the *distinct* texts against the
  broadcast country table, never a pass over the fact rows: the country table
  is a fixed lookup (one row per country) while the labels come from the data.
* **Zone resolution.**  A label is tried whole, then the text before its
  bracket, then the text inside it; one exact label has a manual override.
* **Standardisation.**  Territories are folded into their sovereign state and
  a few codes are merged, bucketed or renamed, then the English name is taken
  again from the code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catchflow.functions.text import label_part_a, label_part_b

# Flags prefixed to every country pattern: case-insensitive, Unicode-aware case
# folding, so that 'RÉUNION' is found by 'r(e|é)union'.
PATTERN_FLAGS = "(?iu)"

# Label whose resolution is forced, and the code it is forced to.
LABEL_OVERRIDES = {"US Virgin Isl.": "USA"}

# Territory rules, applied first-match-wins in this order.  Each entry is the
# sovereign state and the territory codes folded into it.  The one rule keyed
# on a name, Channel Islands (which has no code of its own), sits after the
# United States codes and before all the others.
US_TERRITORIES = ("USA", ("ASM", "GUM", "MNP", "PRI", "VIR"))
CHANNEL_ISLANDS = ("GBR", "Channel Islands")
TERRITORY_RULES = (
    ("GBR", ("AIA", "BMU", "IOT", "VGB", "CYM", "GIB", "PCN", "SHN", "TCA", "FLK", "IMN", "SGS")),
    ("FRA", ("PYF", "MYT", "NCL", "SPM", "WLF", "GUF", "GLP", "MTQ", "MCO", "REU", "MAF", "BLM", "ATF")),
    ("CHN", ("HKG", "MAC")),
    ("NLD", ("ABW", "ANT", "BES", "SXM", "CUW")),
    ("NZL", ("COK", "NIU", "TKL")),
    ("AUS", ("NFK", "CXR", "CCK", "HMD")),
    ("DNK", ("GRL", "FRO")),
    ("TZA", ("EAZ",)),
    ("NOR", ("SJM", "BVT")),
)

# Names and codes used by the renaming and bucketing rules.
TAIWAN_TRADE_NAME = "Other Asia, nes"
TAIWAN_NAME = "Taiwan Province of China"
TAIWAN_CODE = "TWN"
MERGED_CODES = {"LUX": "BEL"}
NEI_CODE = "NEI"
NEI_NAME = "Other nei"
NEI_CODES = ("SMR", "AND")
NEI_NAMES = ("US Misc. Pacific Isds",)
SERBIA_MONTENEGRO = ("SCG", "Serbia and Montenegro")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# --------------------------------------------------------------------------
# Label matching
# --------------------------------------------------------------------------

def country_patterns(countries: DataFrame) -> DataFrame:
    """The country table as (``_iso3``, ``_rx``), patterns carrying the search flags."""
    return countries.select(
        F.col("iso3").alias("_iso3"),
        F.concat(F.lit(PATTERN_FLAGS), F.col("pattern")).alias("_rx"),
    )


def match_texts(texts: DataFrame, text_col: str, countries: DataFrame) -> DataFrame:
    """Pair every text with each country whose pattern is found in it.

    A text without any match is kept once with a null ``_iso3``.  Patterns are
    searched, not anchored.  The country table is the build side of a
    broadcast nested-loop join, so the texts stay partitioned.
    """
    patterns = country_patterns(countries)
    return texts.join(patterns, F.regexp_like(F.col(text_col), F.col("_rx")), "left")


def single_match(iso3: Column | str) -> Column:
    """Aggregate: the matched code when exactly one country matched, else null."""
    iso3 = _col(iso3)
    return F.when(F.count(iso3) == 1, F.min(iso3))


def country_name_to_iso3(labels: DataFrame, countries: DataFrame,
                         label_col: str = "label") -> DataFrame:
    """Dictionary from each distinct non-null label to its single matching code.

    Returns ``(label, iso3)``; ``iso3`` is null for no match or several.
    """
    distinct = labels.select(F.col(label_col).alias("label")).where(F.col("label").isNotNull()).distinct()
    matched = match_texts(distinct, "label", countries)
    return matched.groupBy("label").agg(single_match("_iso3").alias("iso3"))


def country_pattern_check(countries: DataFrame) -> DataFrame:
    """Country rows whose own name is not found by exactly their own pattern.

    ``matched`` lists, sorted, every code whose pattern is found in the name.
    An empty result means every name resolves to itself and to nothing else.
    """
    names = countries.select("iso3", "name")
    matched = match_texts(names, "name", countries)
    listed = matched.groupBy("iso3", "name").agg(
        F.array_sort(F.array_distinct(F.collect_list("_iso3"))).alias("matched")
    )
    own = F.array(F.col("iso3"))
    return listed.where(~((F.size("matched") == 1) & (F.col("matched") == own)))


# --------------------------------------------------------------------------
# Names
# --------------------------------------------------------------------------

def attach_country_name(df: DataFrame, code_col: str, name_col: str,
                        countries: DataFrame) -> DataFrame:
    """Add ``name_col``: the country table's name for ``code_col``, null if absent.

    Codes compare exactly.  The country table has one row per code, so the
    left join never multiplies rows; it is small enough for Spark to
    broadcast by its own size check.
    """
    # The lookup keeps fixed column names, so every name lookup in one plan is
    # the same broadcast and Spark builds it once.
    lookup = countries.select(F.col("iso3").alias("_name_key"), F.col("name").alias("_name_found"))
    joined = df.join(lookup, F.col(code_col) == F.col("_name_key"), "left")
    return joined.select(*[F.col(c) for c in df.columns], F.col("_name_found").alias(name_col))


def iso3_to_country_name(codes: DataFrame, countries: DataFrame, code_col: str = "iso3c") -> DataFrame:
    """``(iso3c, name)`` for every distinct non-null code of ``codes``."""
    distinct = codes.select(F.col(code_col).alias("iso3c")).where(F.col("iso3c").isNotNull()).distinct()
    return attach_country_name(distinct, "iso3c", "name", countries)


# --------------------------------------------------------------------------
# Zone resolution
# --------------------------------------------------------------------------

def split_zone_label(labels: DataFrame, label_col: str = "eez") -> DataFrame:
    """``(label, part_a, part_b)`` for each distinct non-null label."""
    distinct = labels.select(F.col(label_col).alias("label")).where(F.col("label").isNotNull()).distinct()
    return distinct.select("label", label_part_a("label").alias("part_a"), label_part_b("label").alias("part_b"))


def _override(label: Column, code: Column) -> Column:
    result = code
    for text, forced in LABEL_OVERRIDES.items():
        result = F.when(label == text, F.lit(forced)).otherwise(result)
    return result


# Names of the ways a label can resolve, in the order they are tried.
RESOLUTION_PATHS = ("whole_label", "before_bracket", "inside_bracket")
OVERRIDE_PATH = "override"
UNRESOLVED_PATH = "unresolved"


def zone_label_paths(labels: DataFrame, countries: DataFrame, label_col: str = "eez") -> DataFrame:
    """``(label, zone_code, path)`` for each distinct non-null label.

    The whole label is tried first, then the text before its bracket, then
    the text inside it; each try must find exactly one country.  ``path``
    names the try that resolved the label, ``override`` for a forced label,
    or ``unresolved``.
    """
    parts = split_zone_label(labels, label_col)
    texts = parts.select(
        "label",
        F.inline(F.array(
            F.struct(F.lit(0).alias("_try"), F.col("label").alias("_text")),
            F.struct(F.lit(1).alias("_try"), F.col("part_a").alias("_text")),
            F.struct(F.lit(2).alias("_try"), F.col("part_b").alias("_text")),
        )),
    )
    matched = match_texts(texts, "_text", countries)
    tries = []
    for attempt in range(len(RESOLUTION_PATHS)):
        code = F.when(F.col("_try") == attempt, F.col("_iso3"))
        tries.append(F.when(F.count(code) == 1, F.min(code)).alias(f"_t{attempt}"))
    codes = matched.groupBy("label").agg(*tries)
    path = F.when(F.col("label").isin(*LABEL_OVERRIDES), F.lit(OVERRIDE_PATH))
    for attempt, name in enumerate(RESOLUTION_PATHS):
        path = path.when(F.col(f"_t{attempt}").isNotNull(), F.lit(name))
    code = F.coalesce(*[F.col(f"_t{attempt}") for attempt in range(len(RESOLUTION_PATHS))])
    return codes.select(
        "label",
        _override(F.col("label"), code).alias("zone_code"),
        path.otherwise(F.lit(UNRESOLVED_PATH)).alias("path"),
    )


def zone_label_codes(labels: DataFrame, countries: DataFrame, label_col: str = "eez") -> DataFrame:
    """``(label, zone_code)`` for each distinct non-null label (see :func:`zone_label_paths`)."""
    return zone_label_paths(labels, countries, label_col).select("label", "zone_code")


def zone_dictionary(labels: DataFrame, countries: DataFrame, label_col: str = "eez") -> DataFrame:
    """Everything known about each distinct label.

    Columns: ``label, zone_code, zone_code_name, zone_iso3, zone_name`` where
    the last two are the standardised sovereign code and name.  The table has
    one row per distinct label, so it is as small as the label vocabulary.
    """
    codes = zone_label_codes(labels, countries, label_col)
    named = attach_country_name(codes, "zone_code", "zone_code_name", countries)
    return standardize_countries(named, "zone_code", "zone_code_name", countries,
                                 code_out="zone_iso3", name_out="zone_name")


def resolve_zones(catch: DataFrame, dictionary: DataFrame, label_col: str = "eez") -> DataFrame:
    """Catch rows with their zone code and its country name.

    ``dictionary`` is the output of :func:`zone_dictionary`; a null label finds
    no entry and stays unresolved.  Every catch row is kept exactly once.
    """
    lookup = dictionary.select(
        F.col("label").alias("_label"), "zone_code", "zone_code_name", "zone_iso3", "zone_name"
    )
    joined = catch.join(lookup, F.col(label_col) == F.col("_label"), "left")
    return joined.drop("_label")


# --------------------------------------------------------------------------
# Standardisation
# --------------------------------------------------------------------------

def territory_to_sovereign(code: Column | str, name: Column | str) -> Column:
    """Sovereign code of a territory; any other code passes through."""
    code, name = _col(code), _col(name)
    sovereign, codes = US_TERRITORIES
    expr = F.when(code.isin(*codes), F.lit(sovereign))
    expr = expr.when(name == CHANNEL_ISLANDS[1], F.lit(CHANNEL_ISLANDS[0]))
    for sovereign, codes in TERRITORY_RULES:
        expr = expr.when(code.isin(*codes), F.lit(sovereign))
    return expr.otherwise(code)


# The standardisation steps in the order they run; each reads the previous
# step's result.
STANDARDIZE_STEPS = (
    "territory_to_sovereign",
    "recode_taiwan",
    "merge_luxembourg",
    "bucket_nei",
    "canonical_country_name",
)


def standardize_countries(df: DataFrame, code_col: str, name_col: str, countries: DataFrame,
                          code_out: str = "std_iso3", name_out: str = "std_name",
                          through: str = STANDARDIZE_STEPS[-1]) -> DataFrame:
    """Add the standardised code and name of ``(code_col, name_col)``.

    Steps, each reading the previous step's result:

    1. ``territory_to_sovereign``: territories become their sovereign state;
    2. ``recode_taiwan``: the trade name for Taiwan is renamed, and that name
       sets ``TWN``;
    3. ``merge_luxembourg``: Luxembourg is merged into Belgium;
    4. ``bucket_nei``: San Marino, Andorra and the US minor Pacific islands
       go to the not-elsewhere-included bucket ``NEI``, named ``Other nei``;
       ``SCG`` is named Serbia and Montenegro; the name ``Other nei`` forces
       ``NEI``;
    5. ``canonical_country_name``: unless the code is ``NEI``, ``SCG`` or
       missing, the name is taken again from the country table, so an
       unknown code loses its name.

    ``through`` stops after the named step, which shows what each rule does
    on its own input.  Every row is kept; only two columns are added.
    """
    last = STANDARDIZE_STEPS.index(through)
    code, name = F.col(code_col), F.col(name_col)
    step = df.withColumns({"_c": territory_to_sovereign(code, name), "_n": name})
    if last >= 1:
        renamed = F.when(F.col("_n") == TAIWAN_TRADE_NAME, F.lit(TAIWAN_NAME)).otherwise(F.col("_n"))
        step = step.withColumns({
            "_c": F.when(renamed == TAIWAN_NAME, F.lit(TAIWAN_CODE)).otherwise(F.col("_c")),
            "_n": renamed,
        })
    if last >= 2:
        merged = F.col("_c")
        for old, new in MERGED_CODES.items():
            merged = F.when(merged == old, F.lit(new)).otherwise(merged)
        step = step.withColumns({"_c": merged})
    if last >= 3:
        bucketed = (
            F.when(F.col("_c").isin(*NEI_CODES), F.lit(NEI_CODE))
            .when(F.col("_n").isin(*NEI_NAMES), F.lit(NEI_CODE))
            .otherwise(F.col("_c"))
        )
        step = step.withColumns({"_c": bucketed})
        bucket_named = (
            F.when(F.col("_c") == NEI_CODE, F.lit(NEI_NAME))
            .when(F.col("_c") == SERBIA_MONTENEGRO[0], F.lit(SERBIA_MONTENEGRO[1]))
            .otherwise(F.col("_n"))
        )
        step = step.withColumns({
            "_c": F.when(bucket_named == NEI_NAME, F.lit(NEI_CODE)).otherwise(F.col("_c")),
            "_n": bucket_named,
        })
    if last < 4:
        return step.select(*[F.col(c) for c in df.columns], F.col("_c").alias(code_out), F.col("_n").alias(name_out))
    lookup = countries.select(F.col("iso3").alias("_name_key"), F.col("name").alias("_name_found"))
    joined = step.join(lookup, F.col("_c") == F.col("_name_key"), "left")
    keep_name = F.col("_c").isNull() | F.col("_c").isin(NEI_CODE, SERBIA_MONTENEGRO[0])
    std_name = F.when(keep_name, F.col("_n")).otherwise(F.col("_name_found"))
    return joined.select(*[F.col(c) for c in df.columns], F.col("_c").alias(code_out), std_name.alias(name_out))
