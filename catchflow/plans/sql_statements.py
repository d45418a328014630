"""The jobs restated as plain SQL, for checking them with an independent engine.

Each constant is one DuckDB statement over the source tables registered as
views under their own names (``catch_records``, ``trade_records``,
``species_names``, ``product_taxa``, ``country_names``).  They share one chain
of common table expressions (:data:`STAGES`) that rebuilds every stage of the
analysis row by row, without the pre-aggregation, scoping or join strategies
of the Spark jobs, so that a disagreement points at a real difference.

DuckDB's regular expressions have no look-around.  The few country patterns
that use it are restated as an including expression, an excluding one and an
alternative that may match on its own.  The restatement is keyed on the exact
pattern text, so a changed country table fails loudly instead of matching
differently.
"""

from __future__ import annotations

from catchflow.operators.countries import (
    CHANNEL_ISLANDS,
    LABEL_OVERRIDES,
    MERGED_CODES,
    NEI_CODE,
    NEI_CODES,
    NEI_NAME,
    NEI_NAMES,
    SERBIA_MONTENEGRO,
    TAIWAN_CODE,
    TAIWAN_NAME,
    TAIWAN_TRADE_NAME,
    TERRITORY_RULES,
    US_TERRITORIES,
)

_WS = "' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)"


def _q(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def _in(values) -> str:
    return "(" + ", ".join(_q(v) for v in values) + ")"


def _catch_text(column: str) -> str:
    trimmed = f"trim({column}, {_WS})"
    return f"CASE WHEN {trimmed} IN ('', 'NA') THEN NULL ELSE {trimmed} END AS {column}"


def _trade_text(column: str) -> str:
    return f"CASE WHEN {column} IN ('', 'NA') THEN NULL ELSE {column} END AS {column}"


# Look-around patterns of the country table as (pattern, including
# expression, excluding expression, alternative matching on its own).
LOOKAROUND = (
    (r"^(?!.*virgin).*(united states|\busa?\b|\bu\.s\.)", r"(united states|\busa?\b|\bu\.s\.)", "virgin", None),
    (r"^(?!.*guiana).*\bfran(ce|ch)", r"\bfran(ce|ch)", "guiana", None),
    (r"^(?!.*taiwan)(?!.*hong).*china|people.?s rep", "china", "taiwan|hong", "people.?s rep"),
    (r"^(?!.*antilles).*netherlands|holland|dutch", "netherlands", "antilles", "holland|dutch"),
    (r"^(?!.*(democratic|north|dpr)).*korea", "korea", "democratic|north|dpr", None),
    (r"^(?!.*indian ocean).*\bindia\b", r"\bindia\b", "indian ocean", None),
    (r"niger(?!ia)", "niger($|[^i]|i$|i[^a])", None, None),
    (r"^(?!.*american).*samoa", "samoa", "american", None),
    (r"^(?!.*(bissau|equatorial|papua|new)).*guinea", "guinea", "bissau|equatorial|papua|new", None),
    (r"^(?!.*(democratic|kinshasa|\bdr\b)).*congo", "congo", r"democratic|kinshasa|\bdr\b", None),
    (r"dominica(?!n)", "dominica($|[^n])", None, None),
)


def _case_on_pattern(index: int, default: str) -> str:
    arms = " ".join(
        f"WHEN {_q(row[0])} THEN {_q(row[index]) if row[index] is not None else 'NULL'}" for row in LOOKAROUND
    )
    return f"CASE pattern {arms} ELSE {default} END"


def _standardize(source: str, code: str, name: str, prefix: str) -> str:
    """CTEs ``{prefix}_s1`` .. ``{prefix}_std`` adding std_code and std_name to ``source``."""
    territory = [f"WHEN {code} IN {_in(US_TERRITORIES[1])} THEN {_q(US_TERRITORIES[0])}",
                 f"WHEN {name} = {_q(CHANNEL_ISLANDS[1])} THEN {_q(CHANNEL_ISLANDS[0])}"]
    territory += [f"WHEN {code} IN {_in(codes)} THEN {_q(sovereign)}" for sovereign, codes in TERRITORY_RULES]
    merged = " ".join(f"WHEN c2 = {_q(old)} THEN {_q(new)}" for old, new in MERGED_CODES.items())
    return f"""
{prefix}_s1 AS (
  SELECT *, CASE {' '.join(territory)} ELSE {code} END AS c1,
         CASE WHEN {name} = {_q(TAIWAN_TRADE_NAME)} THEN {_q(TAIWAN_NAME)} ELSE {name} END AS n2
  FROM {source}),
{prefix}_s2 AS (
  SELECT *, CASE WHEN n2 = {_q(TAIWAN_NAME)} THEN {_q(TAIWAN_CODE)} ELSE c1 END AS c2 FROM {prefix}_s1),
{prefix}_s3 AS (
  SELECT *, CASE {merged} ELSE c2 END AS c3 FROM {prefix}_s2),
{prefix}_s4 AS (
  SELECT *, CASE WHEN c3 IN {_in(NEI_CODES)} THEN {_q(NEI_CODE)}
                 WHEN n2 IN {_in(NEI_NAMES)} THEN {_q(NEI_CODE)} ELSE c3 END AS c4
  FROM {prefix}_s3),
{prefix}_s5 AS (
  SELECT *, CASE WHEN c4 = {_q(NEI_CODE)} THEN {_q(NEI_NAME)}
                 WHEN c4 = {_q(SERBIA_MONTENEGRO[0])} THEN {_q(SERBIA_MONTENEGRO[1])} ELSE n2 END AS n4
  FROM {prefix}_s4),
{prefix}_s6 AS (
  SELECT *, CASE WHEN n4 = {_q(NEI_NAME)} THEN {_q(NEI_CODE)} ELSE c4 END AS std_code FROM {prefix}_s5),
{prefix}_std AS (
  SELECT s.*, CASE WHEN s.std_code IS NULL OR s.std_code IN ({_q(NEI_CODE)}, {_q(SERBIA_MONTENEGRO[0])})
                   THEN s.n4 ELSE cn.name END AS std_name
  FROM {prefix}_s6 s LEFT JOIN country_names cn ON cn.iso3 = s.std_code)"""


_override = " ".join(f"WHEN l.label = {_q(k)} THEN {_q(v)}" for k, v in LABEL_OVERRIDES.items())

STAGES = f"""
catch AS (
  SELECT record_id, year, {_catch_text('country_iso3_alpha')}, {_catch_text('sciname')},
         {_catch_text('eez')}, live_weight_t
  FROM catch_records),
trade AS (
  SELECT year, {_trade_text('source_country_iso3c')}, {_trade_text('exporter_iso3c')},
         {_trade_text('importer_iso3c')}, {_trade_text('sciname')}, {_trade_text('hs6')},
         {_trade_text('habitat')}, {_trade_text('method')}, live_weight_t
  FROM trade_records),
rx AS (
  SELECT iso3, {_case_on_pattern(1, 'pattern')} AS inc, {_case_on_pattern(2, 'NULL')} AS exc,
         {_case_on_pattern(3, 'NULL')} AS alt
  FROM country_names),
labels AS (SELECT DISTINCT eez AS label FROM catch WHERE eez IS NOT NULL),
texts AS (
  SELECT label, 0 AS try, label AS txt FROM labels
  UNION ALL SELECT label, 1, split_part(label, '(', 1) FROM labels
  UNION ALL SELECT label, 2, CASE WHEN strpos(label, '(') > 0
                                  THEN replace(split_part(label, '(', 2), ')', '') END FROM labels),
hits AS (
  SELECT t.label, t.try, r.iso3 FROM texts t JOIN rx r
    ON t.txt IS NOT NULL
   AND ((regexp_matches(t.txt, r.inc, 'i') AND (r.exc IS NULL OR NOT regexp_matches(t.txt, r.exc, 'i')))
        OR (r.alt IS NOT NULL AND regexp_matches(t.txt, r.alt, 'i')))),
tries AS (
  SELECT label, try, CASE WHEN count(*) = 1 THEN min(iso3) END AS code FROM hits GROUP BY label, try),
codes AS (
  SELECT l.label, CASE {_override} ELSE coalesce(t0.code, t1.code, t2.code) END AS zone_code
  FROM labels l
  LEFT JOIN tries t0 ON t0.label = l.label AND t0.try = 0
  LEFT JOIN tries t1 ON t1.label = l.label AND t1.try = 1
  LEFT JOIN tries t2 ON t2.label = l.label AND t2.try = 2),
named AS (
  SELECT c.label, c.zone_code, cn.name AS zone_code_name
  FROM codes c LEFT JOIN country_names cn ON cn.iso3 = c.zone_code),
{_standardize('named', 'zone_code', 'zone_code_name', 'zd')},
dict AS (
  SELECT label, zone_code, zone_code_name, std_code AS zone_iso3, std_name AS zone_name FROM zd_std),
resolved AS (
  SELECT c.*, d.zone_code, d.zone_code_name, d.zone_iso3, d.zone_name
  FROM catch c LEFT JOIN dict d ON c.eez = d.label),
clean AS (
  SELECT year, country_iso3_alpha AS prod_iso3, sciname, zone_iso3, zone_name,
         'capture' AS prod_method, 'marine' AS habitat,
         CASE WHEN count(live_weight_t) = count(*) THEN sum(live_weight_t) END AS live_weight_t,
         CASE WHEN zone_iso3 = country_iso3_alpha THEN 'domestic' ELSE 'foreign' END AS dwf
  FROM resolved GROUP BY year, country_iso3_alpha, sciname, zone_iso3, zone_name),
shares AS (
  SELECT year, prod_iso3, sciname, zone_iso3, zone_name, dwf,
         CASE WHEN count(live_weight_t) OVER g = count(*) OVER g
              THEN live_weight_t / nullif(sum(live_weight_t) OVER g, 0) END AS prop_by_catch_eez
  FROM clean WINDOW g AS (PARTITION BY year, prod_iso3, sciname)),
eligible AS (SELECT * FROM trade WHERE habitat = 'marine' AND method = 'capture'),
allocated AS (
  SELECT e.year, e.source_country_iso3c, e.exporter_iso3c, e.importer_iso3c, e.sciname, e.hs6,
         e.habitat, e.method, e.live_weight_t * s.prop_by_catch_eez AS live_weight_t,
         s.zone_iso3, s.zone_name, s.dwf, s.prop_by_catch_eez
  FROM eligible e LEFT JOIN shares s
    ON e.year IS NOT DISTINCT FROM s.year
   AND e.source_country_iso3c IS NOT DISTINCT FROM s.prod_iso3
   AND e.sciname IS NOT DISTINCT FROM s.sciname),
unmatched AS (
  SELECT e.* FROM eligible e WHERE NOT EXISTS (
    SELECT 1 FROM shares s
    WHERE e.year IS NOT DISTINCT FROM s.year
      AND e.source_country_iso3c IS NOT DISTINCT FROM s.prod_iso3
      AND e.sciname IS NOT DISTINCT FROM s.sciname)),
fishmeal AS (
  SELECT year, zone_iso3 AS source_country_iso3c, exporter_iso3c, importer_iso3c, sciname, hs6,
         habitat, method, live_weight_t, zone_name, dwf, prop_by_catch_eez, 'fishmeal' AS food_or_fmfo
  FROM allocated WHERE hs6 = '230120'),
trade_codes AS (
  SELECT source_country_iso3c AS iso3c FROM trade
  UNION SELECT exporter_iso3c FROM trade
  UNION SELECT importer_iso3c FROM trade),
fm_zone_totals AS (
  SELECT source_country_iso3c, coalesce(sum(live_weight_t), 0.0) AS live_weight_t
  FROM fishmeal GROUP BY source_country_iso3c),
fm_top_zones AS (
  SELECT * FROM (SELECT *, rank() OVER (ORDER BY live_weight_t DESC) AS rank FROM fm_zone_totals)
  WHERE rank <= 10),
fm_importer_totals AS (
  SELECT importer_iso3c, coalesce(sum(live_weight_t), 0.0) AS live_weight_t
  FROM fishmeal GROUP BY importer_iso3c),
fm_top_importers AS (
  SELECT * FROM (SELECT *, rank() OVER (ORDER BY live_weight_t DESC) AS rank FROM fm_importer_totals)
  WHERE rank <= 10)"""

WATCHLIST_SQL = "('BEL', 'BRA', 'CAN', 'CHL', 'MEX', 'PHL', 'PER', 'GBR', 'USA', 'ESP', 'MYS', 'GHA', 'SEN')"


def _with(body: str) -> str:
    return f"WITH {STAGES},\n{body}"


def _facets(source: str, facet: str, series: str, n: int, min_share: float, fill: bool) -> str:
    """Body of a faceted series over the CTE ``source`` (ends in a SELECT)."""
    filled = f"""
years AS (SELECT DISTINCT year FROM {source} WHERE year IS NOT NULL),
pairs AS (SELECT DISTINCT facet, series FROM pooled),
grid AS (SELECT y.year, p.facet, p.series FROM pairs p, years y)
SELECT g.year, g.facet, g.series, coalesce(p.live_weight_t, 0.0) AS live_weight_t
FROM grid g LEFT JOIN pooled p
  ON g.year = p.year AND g.facet IS NOT DISTINCT FROM p.facet AND g.series IS NOT DISTINCT FROM p.series
UNION ALL SELECT * FROM pooled WHERE year IS NULL""" if fill else "\nSELECT * FROM pooled"
    return f"""
base AS (SELECT year, {facet} AS facet, {series} AS series, live_weight_t FROM {source}),
yearly AS (SELECT year, facet, series, coalesce(sum(live_weight_t), 0.0) AS w FROM base GROUP BY ALL),
facet_totals AS (SELECT facet, sum(w) AS ft FROM yearly GROUP BY facet),
kept AS (
  SELECT * FROM (SELECT *, row_number() OVER (ORDER BY ft DESC, facet ASC NULLS LAST) AS pos FROM facet_totals)
  WHERE pos <= {n}),
series_totals AS (SELECT facet, series, sum(w) AS st FROM yearly GROUP BY facet, series),
labelled AS (
  SELECT y.year, y.facet,
         CASE WHEN k.ft <> 0 AND s.st < {min_share} * k.ft THEN 'Other' ELSE y.series END AS series, y.w
  FROM yearly y
  JOIN kept k ON y.facet IS NOT DISTINCT FROM k.facet
  JOIN series_totals s ON y.facet IS NOT DISTINCT FROM s.facet AND y.series IS NOT DISTINCT FROM s.series),
pooled AS (SELECT year, facet, series, sum(w) AS live_weight_t FROM labelled GROUP BY ALL){',' if fill else ''}{filled}"""


def _edges(source: str, first: str, by: str = "") -> str:
    head = f"{by}, " if by else ""
    return f"""
links AS (
  SELECT {head}1 AS step, {first} AS from_node, exporter_iso3c AS to_node, live_weight_t FROM {source}
  UNION ALL
  SELECT {head}2, exporter_iso3c, importer_iso3c, live_weight_t FROM {source})
SELECT {head}step, from_node, to_node, coalesce(sum(live_weight_t), 0.0) AS live_weight_t
FROM links GROUP BY ALL"""


PRODUCTION_INGEST = _with("x AS (SELECT 1) SELECT * FROM catch")
TRADE_INGEST = _with("x AS (SELECT 1) SELECT * FROM trade")
TAXA_CODES_EXTRACT = """
SELECT CASE WHEN length(hs6) = 5 THEN '0' || hs6 ELSE hs6 END AS hs6,
       CASE WHEN hs_version IS NULL THEN NULL
            WHEN length(hs_version) = 1 THEN 'HS0' || hs_version ELSE 'HS' || hs_version END AS hs_version,
       sciname
FROM product_taxa"""
SPECIES_EXTRACT = "SELECT sciname, common_name FROM species_names"
SPLIT_ZONE_LABEL = _with("""x AS (SELECT 1)
SELECT label, split_part(label, '(', 1) AS part_a,
       CASE WHEN strpos(label, '(') > 0 THEN replace(split_part(label, '(', 2), ')', '') END AS part_b
FROM labels""")
COUNTRY_NAME_TO_ISO3 = _with("""x AS (SELECT 1)
SELECT l.label, t.code AS iso3 FROM labels l LEFT JOIN tries t ON t.label = l.label AND t.try = 0""")
RESOLVE_ZONES = _with("x AS (SELECT 1) SELECT record_id, eez, zone_code, zone_code_name FROM resolved")
CLEAN_PRODUCTION = _with("x AS (SELECT 1) SELECT * FROM clean")
ZONE_SHARES = _with("x AS (SELECT 1) SELECT * FROM shares")
ALLOCATE_TRADE = _with("x AS (SELECT 1) SELECT * FROM allocated")
UNMATCHED_TRADE = _with("x AS (SELECT 1) SELECT * FROM unmatched")
FISHMEAL_FLOWS = _with("x AS (SELECT 1) SELECT * FROM fishmeal")
ALLOCATION_FANOUT_COUNTS = _with("""
per_row AS (
  SELECT e.live_weight_t, (SELECT count(*) FROM shares s
     WHERE e.year IS NOT DISTINCT FROM s.year AND e.source_country_iso3c IS NOT DISTINCT FROM s.prod_iso3
       AND e.sciname IS NOT DISTINCT FROM s.sciname) AS k
  FROM eligible e)
SELECT k, count(*) AS n_trade_rows, coalesce(sum(live_weight_t), 0.0) AS trade_t FROM per_row GROUP BY k""")
ATTACH_COMMON_NAME = _with("""x AS (SELECT 1)
SELECT f.*, sn.common_name FROM fishmeal f LEFT JOIN species_names sn ON sn.sciname = f.sciname""")
ISO3_TO_COUNTRY_NAME = _with("""x AS (SELECT 1)
SELECT t.iso3c, cn.name FROM trade_codes t LEFT JOIN country_names cn ON cn.iso3 = t.iso3c
WHERE t.iso3c IS NOT NULL""")
STANDARDIZE_COUNTRIES = _with(f"""
tc AS (SELECT t.iso3c, cn.name FROM trade_codes t LEFT JOIN country_names cn ON cn.iso3 = t.iso3c
       WHERE t.iso3c IS NOT NULL),
{_standardize('tc', 'iso3c', 'name', 'tr')}
SELECT iso3c, name, std_code AS std_iso3, std_name FROM tr_std""")
_NAMED_TRADE_CODES = """
tc AS (SELECT t.iso3c, cn.name FROM trade_codes t LEFT JOIN country_names cn ON cn.iso3 = t.iso3c
       WHERE t.iso3c IS NOT NULL),"""


def _standardize_through(stage: str, code: str, name: str) -> str:
    return _with(f"""{_NAMED_TRADE_CODES}
{_standardize('tc', 'iso3c', 'name', 'tr')}
SELECT iso3c, name, {code} AS std_iso3, {name} AS std_name FROM {stage}""")


TERRITORY_TO_SOVEREIGN = _standardize_through("tr_s1", "c1", "name")
RECODE_TAIWAN = _standardize_through("tr_s2", "c2", "n2")
MERGE_LUXEMBOURG = _standardize_through("tr_s3", "c3", "n2")
BUCKET_NEI = _standardize_through("tr_s6", "std_code", "n4")
CANONICAL_COUNTRY_NAME = STANDARDIZE_COUNTRIES
NORMALIZE_TAXA_CODES = TAXA_CODES_EXTRACT
TRADE_ROLE_CODES = _with("""x AS (SELECT 1)
SELECT DISTINCT 'source' AS role, source_country_iso3c AS iso3c FROM trade
UNION SELECT DISTINCT 'exporter', exporter_iso3c FROM trade
UNION SELECT DISTINCT 'importer', importer_iso3c FROM trade""")
LANDINGS_BY_YEAR = _with("""x AS (SELECT 1)
SELECT year, dwf, CASE WHEN count(live_weight_t) = count(*) THEN sum(live_weight_t) END / 1e6 AS live_weight_mt
FROM clean GROUP BY year, dwf""")
LANDINGS_BY_FLAG_YEAR = _with("""x AS (SELECT 1)
SELECT year, prod_iso3, dwf,
       CASE WHEN count(live_weight_t) = count(*) THEN sum(live_weight_t) END / 1e6 AS live_weight_mt
FROM clean GROUP BY year, prod_iso3, dwf""")


def _mean_foreign(key: str) -> str:
    return _with(f"""
y AS (SELECT count(*) AS n FROM (SELECT DISTINCT year FROM clean)),
totals AS (
  SELECT {key}, CASE WHEN count(live_weight_t) = count(*) THEN sum(live_weight_t) END AS total
  FROM clean WHERE dwf = 'foreign' GROUP BY {key}),
means AS (SELECT {key}, total / (SELECT n FROM y) / 1e6 AS mean_annual_mt FROM totals WHERE total > 1e6)
SELECT {key}, mean_annual_mt,
       CAST(row_number() OVER (ORDER BY mean_annual_mt ASC, {key} ASC NULLS LAST) AS INTEGER) AS position
FROM means""")


def _foreign_series(key: str, min_total: float) -> str:
    return _with(f"""
f AS (SELECT * FROM clean WHERE dwf = 'foreign'),
keep AS (
  SELECT {key} FROM f GROUP BY {key}
  HAVING CASE WHEN count(live_weight_t) = count(*) THEN sum(live_weight_t) END > {min_total})
SELECT year, {key}, CASE WHEN count(live_weight_t) = count(*) THEN sum(live_weight_t) END / 1e6 AS live_weight_mt
FROM f WHERE {key} IN (SELECT {key} FROM keep) OR ({key} IS NULL AND EXISTS (SELECT 1 FROM keep WHERE {key} IS NULL))
GROUP BY year, {key}""")


MEAN_FOREIGN_BY_ZONE = _mean_foreign("zone_name")
MEAN_FOREIGN_BY_FLAG = _mean_foreign("prod_iso3")
FOREIGN_SERIES_BY_ZONE = _foreign_series("zone_name", 15e6)
FOREIGN_SERIES_BY_SPECIES = _foreign_series("sciname", 5e6)
LOW_CATCH_COUNTS = _with("""x AS (SELECT 1)
SELECT count(*) AS n_rows, count(*) FILTER (WHERE live_weight_t < 0.1) AS n_below FROM clean""")
FLEET_ZONE_MATRIX = _with("""x AS (SELECT 1)
SELECT prod_iso3, zone_iso3, min(dwf) AS dwf,
       CASE WHEN count(live_weight_t) = count(*) THEN sum(live_weight_t) END AS live_weight_t,
       count(DISTINCT year) AS n_years
FROM clean GROUP BY prod_iso3, zone_iso3""")
CATCH_BY_FLAG_SPECIES_YEAR = _with("""x AS (SELECT 1)
SELECT year, prod_iso3, sciname,
       CASE WHEN count(live_weight_t) = count(*) THEN sum(live_weight_t) END AS live_weight_t,
       CASE WHEN count(*) FILTER (WHERE dwf = 'foreign') = 0 THEN 0.0
            WHEN count(live_weight_t) FILTER (WHERE dwf = 'foreign') = count(*) FILTER (WHERE dwf = 'foreign')
            THEN sum(live_weight_t) FILTER (WHERE dwf = 'foreign') END AS foreign_t,
       count(*) AS n_zones
FROM clean GROUP BY year, prod_iso3, sciname""")
TOP_FOREIGN_SPECIES = _with("""
t AS (
  SELECT source_country_iso3c AS flag, sciname,
         CASE WHEN count(live_weight_t) = count(*) THEN sum(live_weight_t) END AS live_weight_t
  FROM allocated WHERE source_country_iso3c IN ('CHN', 'ESP') AND year = 2019 AND dwf = 'foreign'
  GROUP BY source_country_iso3c, sciname)
SELECT * FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY flag ORDER BY live_weight_t DESC NULLS LAST,
                                                     sciname ASC NULLS LAST) AS INTEGER) AS place FROM t)
WHERE place <= 25""")
TOP_FOREIGN_SPECIES_BY_FLAG_YEAR = _with("""
t AS (
  SELECT source_country_iso3c, year, sciname,
         CASE WHEN count(live_weight_t) = count(*) THEN sum(live_weight_t) END AS live_weight_t
  FROM allocated WHERE dwf = 'foreign' GROUP BY source_country_iso3c, year, sciname)
SELECT * FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY source_country_iso3c, year
                                    ORDER BY live_weight_t DESC NULLS LAST, sciname ASC NULLS LAST) AS INTEGER) AS place
  FROM t)
WHERE place <= 25""")
FLEET_FLOWS_BY_FLAG = _with(
    "src AS (SELECT * FROM allocated WHERE source_country_iso3c = 'CHN' AND year = 2019 "
    "AND sciname = 'illex argentinus'),"
    + _edges("src", "source_country_iso3c"))
FLEET_FLOWS_BY_ZONE = _with(
    "src AS (SELECT source_country_iso3c AS flag, * FROM allocated WHERE year = 2019 AND "
    "((source_country_iso3c = 'CHN' AND sciname = 'illex argentinus') OR "
    "(source_country_iso3c = 'ESP' AND sciname = 'prionace glauca'))),"
    + _edges("src", "zone_iso3", by="flag"))
ZONE_FLOWS = _with(
    "src AS (SELECT * FROM allocated WHERE zone_iso3 = 'PER' AND sciname = 'dosidicus gigas'),"
    + _edges("src", "source_country_iso3c"))
ZONE_FLOWS_IN_PERIOD = _with(
    "src AS (SELECT * FROM allocated WHERE zone_iso3 = 'MDG' AND sciname = 'katsuwonus pelamis' "
    "AND year BETWEEN 2015 AND 2019),"
    + _edges("src", "source_country_iso3c"))
FLOW_EDGES = _with("src AS (SELECT * FROM allocated)," + _edges("src", "source_country_iso3c"))
ZONE_FLOW_EDGES = _with("src AS (SELECT * FROM allocated)," + _edges("src", "zone_iso3", by="year"))


def _balance(where_trade: str, group: str) -> str:
    strict = "CASE WHEN count(live_weight_t) = count(*) THEN sum(live_weight_t) END"
    return f"""
o AS (SELECT {group}, {strict} AS original_t FROM eligible WHERE {where_trade} GROUP BY {group}),
a AS (SELECT {group}, {strict} AS allocated_t, count(*) AS allocated_rows FROM allocated WHERE {where_trade}
      GROUP BY {group}),
u AS (SELECT {group}, coalesce(sum(live_weight_t), 0.0) AS unallocated_t FROM unmatched WHERE {where_trade}
      GROUP BY {group})"""


MASS_BALANCE = _with(_balance("source_country_iso3c = 'CHN' AND year = 2019", "year") + """
SELECT 'CHN' AS flag, 2019 AS year, (SELECT original_t FROM o) AS original_t,
       (SELECT allocated_t FROM a) AS allocated_t, coalesce((SELECT allocated_rows FROM a), 0) AS allocated_rows,
       coalesce((SELECT unallocated_t FROM u), 0.0) AS unallocated_t,
       (SELECT allocated_t FROM a) - (SELECT original_t FROM o) AS difference_t""")
MASS_BALANCE_BY_FLAG_YEAR = _with(_balance("TRUE", "year, source_country_iso3c") + """
SELECT o.year, o.source_country_iso3c, o.original_t, a.allocated_t, a.allocated_rows,
       coalesce(u.unallocated_t, 0.0) AS unallocated_t, a.allocated_t - o.original_t AS difference_t
FROM o
LEFT JOIN a ON a.year IS NOT DISTINCT FROM o.year AND a.source_country_iso3c IS NOT DISTINCT FROM o.source_country_iso3c
LEFT JOIN u ON u.year IS NOT DISTINCT FROM o.year AND u.source_country_iso3c IS NOT DISTINCT FROM o.source_country_iso3c""")
FISHMEAL_BY_YEAR = _with("""x AS (SELECT 1)
SELECT year, CASE WHEN hs6 = '230120' THEN 'fishmeal' WHEN hs6 <> '230120' THEN 'nonfishmeal' END AS food_or_fmfo,
       coalesce(sum(live_weight_t), 0.0) AS live_weight_t
FROM allocated GROUP BY ALL""")
TOP_FISHMEAL_ZONES = _with("x AS (SELECT 1) SELECT source_country_iso3c, live_weight_t, CAST(rank AS INTEGER) AS rank FROM fm_top_zones")
TOP_FISHMEAL_IMPORTERS = _with("x AS (SELECT 1) SELECT importer_iso3c, live_weight_t, CAST(rank AS INTEGER) AS rank FROM fm_top_importers")
_TOP_ZONE_ROWS = ("src AS (SELECT * FROM fishmeal f WHERE EXISTS (SELECT 1 FROM fm_top_zones t "
                  "WHERE t.source_country_iso3c IS NOT DISTINCT FROM f.source_country_iso3c)),")
_TOP_IMPORTER_ROWS = ("src AS (SELECT * FROM fishmeal f WHERE EXISTS (SELECT 1 FROM fm_top_importers t "
                      "WHERE t.importer_iso3c IS NOT DISTINCT FROM f.importer_iso3c)),")
_WATCH_ZONE_ROWS = (f"src AS (SELECT * FROM fishmeal WHERE source_country_iso3c IN {WATCHLIST_SQL} AND "
                    "source_country_iso3c NOT IN (SELECT source_country_iso3c FROM fm_top_zones "
                    "WHERE source_country_iso3c IS NOT NULL)),")
_WATCH_IMPORTER_ROWS = (f"src AS (SELECT * FROM fishmeal WHERE importer_iso3c IN {WATCHLIST_SQL} AND "
                        "importer_iso3c NOT IN (SELECT importer_iso3c FROM fm_top_importers "
                        "WHERE importer_iso3c IS NOT NULL)),")
FISHMEAL_SPECIES_TOP_ZONES = _with(_TOP_ZONE_ROWS + _facets("src", "zone_name", "sciname", 10, 0.1, False))
FISHMEAL_SPECIES_WATCH_ZONES = _with(_WATCH_ZONE_ROWS + _facets("src", "zone_name", "sciname", 10, 0.15, False))
FISHMEAL_SPECIES_TOP_IMPORTERS = _with(_TOP_IMPORTER_ROWS + _facets("src", "importer_iso3c", "sciname", 10, 0.1, False))
FISHMEAL_SPECIES_WATCH_IMPORTERS = _with(
    _WATCH_IMPORTER_ROWS + _facets("src", "importer_iso3c", "sciname", 12, 0.1, False))
FISHMEAL_ZONES_TOP_IMPORTERS = _with(_TOP_IMPORTER_ROWS + _facets("src", "importer_iso3c", "zone_name", 10, 0.1, True))
FISHMEAL_ZONES_WATCH_IMPORTERS = _with(
    _WATCH_IMPORTER_ROWS + _facets("src", "importer_iso3c", "zone_name", 12, 0.1, True))
FACETED_SERIES = _with("src AS (SELECT * FROM fishmeal)," + _facets("src", "importer_iso3c", "sciname", 10, 0.1, False))
CODE_CARDINALITY = _with("""x AS (SELECT 1)
SELECT (SELECT count(*) FROM (SELECT DISTINCT importer_iso3c FROM trade)) AS n_importers,
       (SELECT count(*) FROM (SELECT DISTINCT country_iso3_alpha FROM catch)) AS n_producers""")
CODE_COVERAGE = _with("""
imp AS (SELECT DISTINCT importer_iso3c AS iso3 FROM trade),
prod AS (SELECT DISTINCT country_iso3_alpha AS iso3 FROM catch)
SELECT 'importer_only' AS side, iso3 FROM imp i
WHERE NOT EXISTS (SELECT 1 FROM prod p WHERE p.iso3 IS NOT DISTINCT FROM i.iso3)
UNION ALL
SELECT 'producer_only', iso3 FROM prod p
WHERE NOT EXISTS (SELECT 1 FROM imp i WHERE p.iso3 IS NOT DISTINCT FROM i.iso3)""")
UNRESOLVED_ZONES = _with("x AS (SELECT 1) SELECT record_id, eez FROM resolved WHERE zone_code IS NULL")
MISSING_STANDARD_CODE = _with("x AS (SELECT 1) SELECT record_id, eez, zone_code FROM resolved WHERE zone_iso3 IS NULL")
MISSING_STANDARD_NAME = _with("x AS (SELECT 1) SELECT record_id, eez, zone_iso3 FROM resolved WHERE zone_name IS NULL")
_OUTSIDE = """
outside AS (
  SELECT record_id, eez, zone_code, zone_code_name, zone_iso3, zone_name FROM resolved r
  WHERE NOT EXISTS (SELECT 1 FROM trade_codes t WHERE t.iso3c IS NOT DISTINCT FROM r.zone_iso3))"""
CATCH_OUTSIDE_TRADE = _with(_OUTSIDE + "\nSELECT * FROM outside")
ZONES_OUTSIDE_TRADE = _with(_OUTSIDE + "\nSELECT DISTINCT zone_code, zone_code_name, zone_iso3, zone_name FROM outside")
COUNTRY_PATTERN_CHECK = _with("""
m AS (
  SELECT cn.iso3, cn.name, list_sort(list_distinct(list(r.iso3) FILTER (WHERE r.iso3 IS NOT NULL))) AS matched
  FROM country_names cn LEFT JOIN rx r
    ON (regexp_matches(cn.name, r.inc, 'i') AND (r.exc IS NULL OR NOT regexp_matches(cn.name, r.exc, 'i')))
    OR (r.alt IS NOT NULL AND regexp_matches(cn.name, r.alt, 'i'))
  GROUP BY cn.iso3, cn.name)
SELECT iso3, name, coalesce(matched, []) AS matched FROM m
WHERE coalesce(matched, []) <> [iso3]""")
FOREIGN_SHARE_BY_FLAG_YEAR = _with("""
t AS (
  SELECT year, prod_iso3,
         CASE WHEN count(*) FILTER (WHERE dwf = 'domestic') = 0 THEN 0.0
              WHEN count(live_weight_t) FILTER (WHERE dwf = 'domestic') = count(*) FILTER (WHERE dwf = 'domestic')
              THEN sum(live_weight_t) FILTER (WHERE dwf = 'domestic') END AS domestic_t,
         CASE WHEN count(*) FILTER (WHERE dwf = 'foreign') = 0 THEN 0.0
              WHEN count(live_weight_t) FILTER (WHERE dwf = 'foreign') = count(*) FILTER (WHERE dwf = 'foreign')
              THEN sum(live_weight_t) FILTER (WHERE dwf = 'foreign') END AS foreign_t
  FROM clean GROUP BY year, prod_iso3)
SELECT year, prod_iso3, domestic_t, foreign_t, foreign_t / nullif(domestic_t + foreign_t, 0) AS foreign_share FROM t""")
UNRESOLVED_ZONE_TRADE = _with("""
t AS (
  SELECT year, source_country_iso3c,
         coalesce(sum(live_weight_t) FILTER (WHERE zone_iso3 IS NOT NULL), 0.0) AS resolved_t,
         coalesce(sum(live_weight_t) FILTER (WHERE zone_iso3 IS NULL), 0.0) AS unresolved_t
  FROM allocated WHERE dwf IS NOT NULL GROUP BY year, source_country_iso3c)
SELECT *, unresolved_t / nullif(resolved_t + unresolved_t, 0) AS unresolved_share FROM t""")
LABEL_RESOLUTION_SUMMARY = _with(f"""
paths AS (
  SELECT l.label,
         CASE WHEN l.label IN {_in(LABEL_OVERRIDES)} THEN 'override'
              WHEN t0.code IS NOT NULL THEN 'whole_label'
              WHEN t1.code IS NOT NULL THEN 'before_bracket'
              WHEN t2.code IS NOT NULL THEN 'inside_bracket'
              ELSE 'unresolved' END AS path
  FROM labels l
  LEFT JOIN tries t0 ON t0.label = l.label AND t0.try = 0
  LEFT JOIN tries t1 ON t1.label = l.label AND t1.try = 1
  LEFT JOIN tries t2 ON t2.label = l.label AND t2.try = 2)
SELECT CASE WHEN c.eez IS NULL THEN 'no_label' ELSE p.path END AS path,
       count(DISTINCT c.eez) AS n_labels, count(*) AS catch_rows,
       coalesce(sum(c.live_weight_t), 0.0) AS catch_t
FROM catch c LEFT JOIN paths p ON p.label = c.eez
GROUP BY 1""")
SPECIES_COMMON_NAME_COVERAGE = _with("""
fm_species AS (
  SELECT sciname, coalesce(sum(live_weight_t), 0.0) AS live_weight_t FROM fishmeal GROUP BY sciname),
name_rows AS (
  SELECT sciname, count(*) AS n_rows, count(common_name) AS n_named FROM species_names GROUP BY sciname),
coverage AS (
  SELECT f.sciname, f.live_weight_t, coalesce(n.n_rows, 0) AS n_names,
         CASE WHEN n.n_rows IS NULL THEN 'not_listed'
              WHEN n.n_rows > 1 THEN 'listed_more_than_once'
              WHEN n.n_named < n.n_rows THEN 'missing_name' END AS issue
  FROM fm_species f LEFT JOIN name_rows n ON n.sciname = f.sciname)
SELECT * FROM coverage WHERE issue IS NOT NULL""")
CONSUMPTION_FLOWS = _with("""
moves AS (
  SELECT year, sciname, zone_iso3, prod_iso3 AS country_iso3, live_weight_t AS landed, 0 AS imported, 0 AS exported
  FROM clean
  UNION ALL SELECT year, sciname, zone_iso3, importer_iso3c, 0, live_weight_t, 0 FROM allocated WHERE dwf IS NOT NULL
  UNION ALL SELECT year, sciname, zone_iso3, exporter_iso3c, 0, 0, live_weight_t FROM allocated WHERE dwf IS NOT NULL),
summed AS (
  SELECT year, sciname, zone_iso3, country_iso3, coalesce(sum(landed), 0.0) AS landed_t,
         coalesce(sum(imported), 0.0) AS imported_t, coalesce(sum(exported), 0.0) AS exported_t
  FROM moves GROUP BY ALL)
SELECT *, CASE WHEN abs(landed_t + imported_t - exported_t) < 1e-6 * greatest(landed_t, imported_t, exported_t)
               THEN 0.0 ELSE landed_t + imported_t - exported_t END AS retained_t
FROM summed""")
COUNTRY_PROFILES = _with("""
present AS (
  SELECT year, prod_iso3 AS country_iso3 FROM clean UNION SELECT year, zone_iso3 FROM clean
  UNION SELECT year, exporter_iso3c FROM eligible UNION SELECT year, importer_iso3c FROM eligible),
fleet AS (
  SELECT year, prod_iso3 AS c, sum(live_weight_t) FILTER (dwf = 'domestic') AS home,
         sum(live_weight_t) FILTER (dwf = 'foreign') AS distant FROM clean GROUP BY ALL),
host AS (SELECT year, zone_iso3 AS c, sum(live_weight_t) AS hosted FROM clean WHERE dwf = 'foreign' GROUP BY ALL),
sold AS (SELECT year, exporter_iso3c AS c, sum(live_weight_t) AS exported FROM eligible GROUP BY ALL),
bought AS (
  SELECT year, importer_iso3c AS c, sum(live_weight_t) AS imported,
         sum(live_weight_t) FILTER (hs6 = '230120') AS fishmeal FROM eligible GROUP BY ALL),
caught AS (
  SELECT year, importer_iso3c AS c, sum(live_weight_t) AS caught_abroad FROM allocated WHERE dwf = 'foreign' GROUP BY ALL)
SELECT p.year, p.country_iso3, coalesce(home, 0.0) AS home_t, coalesce(distant, 0.0) AS distant_t,
       coalesce(hosted, 0.0) AS hosted_t, coalesce(exported, 0.0) AS exported_t, coalesce(imported, 0.0) AS imported_t,
       coalesce(fishmeal, 0.0) AS fishmeal_imported_t, coalesce(caught_abroad, 0.0) AS foreign_caught_imported_t
FROM present p
LEFT JOIN fleet f ON f.year IS NOT DISTINCT FROM p.year AND f.c = p.country_iso3
LEFT JOIN host h ON h.year IS NOT DISTINCT FROM p.year AND h.c = p.country_iso3
LEFT JOIN sold s ON s.year IS NOT DISTINCT FROM p.year AND s.c = p.country_iso3
LEFT JOIN bought b ON b.year IS NOT DISTINCT FROM p.year AND b.c = p.country_iso3
LEFT JOIN caught a ON a.year IS NOT DISTINCT FROM p.year AND a.c = p.country_iso3
WHERE p.country_iso3 IS NOT NULL""")
UNMATCHED_TRADE_CAUSES = _with(f"""
lost AS (
  SELECT year, source_country_iso3c, sciname, lower(trim(sciname, {_WS})) AS species, count(*) AS n_rows,
         coalesce(sum(live_weight_t), 0.0) AS trade_t
  FROM unmatched GROUP BY ALL),
fished AS (SELECT DISTINCT year, prod_iso3, lower(trim(sciname, {_WS})) AS species FROM clean)
SELECT year, source_country_iso3c, sciname,
       CASE WHEN source_country_iso3c IS NULL OR sciname IS NULL THEN 'missing_key'
            WHEN EXISTS (SELECT 1 FROM fished f WHERE f.prod_iso3 = l.source_country_iso3c AND f.species = l.species
                         AND f.year IS NOT DISTINCT FROM l.year) THEN 'spelling'
            WHEN NOT EXISTS (SELECT 1 FROM fished f WHERE f.species = l.species) THEN 'species_never_caught'
            WHEN NOT EXISTS (SELECT 1 FROM fished f WHERE f.prod_iso3 = l.source_country_iso3c
                             AND f.species = l.species) THEN 'fleet_never_caught'
            ELSE 'other_year' END AS cause, n_rows, trade_t
FROM lost l""")
PRODUCT_SPECIES_CHECK = _with("""
taxa AS (SELECT CASE WHEN length(hs6) = 5 THEN '0' || hs6 ELSE hs6 END AS hs6, sciname FROM product_taxa),
sold AS (
  SELECT CASE WHEN length(hs6) = 5 THEN '0' || hs6 ELSE hs6 END AS hs6, sciname, count(*) AS n_rows,
         coalesce(sum(live_weight_t), 0.0) AS trade_t
  FROM trade WHERE hs6 IS NOT NULL AND sciname IS NOT NULL GROUP BY ALL)
SELECT hs6, sciname, CASE WHEN EXISTS (SELECT 1 FROM taxa t WHERE t.hs6 = s.hs6) THEN 'species_not_listed'
                          ELSE 'unknown_code' END AS issue, n_rows, trade_t
FROM sold s WHERE NOT EXISTS (SELECT 1 FROM taxa t WHERE t.hs6 = s.hs6 AND t.sciname = s.sciname)""")
DOUBLE_COUNT_AUDIT = _with("""
records AS (
  SELECT 'catch' AS source, year, live_weight_t,
         row_number() OVER (PARTITION BY year, country_iso3_alpha, sciname, eez, live_weight_t) AS copy FROM catch
  UNION ALL
  SELECT 'trade', year, live_weight_t,
         row_number() OVER (PARTITION BY year, source_country_iso3c, exporter_iso3c, importer_iso3c, sciname, hs6,
                                         habitat, method, live_weight_t) FROM trade)
SELECT source, year, count(*) AS n_rows, count(*) FILTER (copy > 1) AS surplus_rows,
       coalesce(sum(live_weight_t), 0.0) AS total_t, coalesce(sum(live_weight_t) FILTER (copy > 1), 0.0) AS surplus_t
FROM records GROUP BY ALL""")

_COVERED = """
known AS (SELECT * FROM shares WHERE prop_by_catch_eez IS NOT NULL),
covered AS (SELECT DISTINCT year, prod_iso3, sciname FROM known),
records AS (SELECT *, row_number() OVER () AS record FROM eligible),
uncovered AS (SELECT * FROM records e WHERE NOT EXISTS (SELECT 1 FROM covered c WHERE c.year IS NOT DISTINCT FROM e.year
  AND c.prod_iso3 IS NOT DISTINCT FROM e.source_country_iso3c AND c.sciname IS NOT DISTINCT FROM e.sciname)),
"""
PUBLISH_ALLOCATED_TRADE = _with(_COVERED + """
origin AS (SELECT year, coalesce(sum(live_weight_t), 0.0) AS eligible_t FROM eligible GROUP BY year),
lost AS (SELECT year, sum(live_weight_t) AS lost_t FROM uncovered GROUP BY year),
stored AS (SELECT year, count(*) AS stored_rows, coalesce(sum(live_weight_t), 0.0) AS stored_t FROM allocated GROUP BY year),
gaps AS (SELECT year, eligible_t, coalesce(lost_t, 0.0) AS unallocated_t, stored_rows, stored_t,
  stored_t + coalesce(lost_t, 0.0) - eligible_t AS gap FROM origin LEFT JOIN lost USING (year) LEFT JOIN stored USING (year))
SELECT year, eligible_t, unallocated_t, stored_rows, stored_t,
  CASE WHEN abs(gap) <= 1e-6 * eligible_t + 1e-6 THEN 0.0 ELSE gap END AS difference_t,
  abs(gap) <= 1e-6 * eligible_t + 1e-6 AS published FROM gaps""")
RESCUE_UNMATCHED_TRADE = _with(_COVERED + """
near AS (SELECT u.record, c.year AS share_year, row_number() OVER (PARTITION BY u.record ORDER BY abs(c.year - u.year), c.year) AS place
  FROM uncovered u JOIN covered c ON c.prod_iso3 IS NOT DISTINCT FROM u.source_country_iso3c
    AND c.sciname IS NOT DISTINCT FROM u.sciname AND c.year IS NOT NULL)
SELECT u.year, u.source_country_iso3c, u.exporter_iso3c, u.importer_iso3c, u.sciname, u.hs6, u.habitat, u.method,
  CASE WHEN n.share_year IS NULL THEN u.live_weight_t ELSE u.live_weight_t * k.prop_by_catch_eez END AS live_weight_t,
  k.zone_iso3, k.zone_name, k.dwf, k.prop_by_catch_eez, n.share_year
FROM uncovered u LEFT JOIN near n ON n.record = u.record AND n.place = 1
LEFT JOIN known k ON k.year = n.share_year AND k.prod_iso3 IS NOT DISTINCT FROM u.source_country_iso3c
  AND k.sciname IS NOT DISTINCT FROM u.sciname""")
ZONE_TRADE_UNCERTAINTY = _with(_COVERED + """
chances AS (SELECT r.record, r.year, k.zone_iso3, r.live_weight_t AS w, sum(k.prop_by_catch_eez) AS p
  FROM records r JOIN known k ON k.year IS NOT DISTINCT FROM r.year AND k.prod_iso3 IS NOT DISTINCT FROM r.source_country_iso3c
    AND k.sciname IS NOT DISTINCT FROM r.sciname GROUP BY ALL),
totals AS (SELECT year, zone_iso3, count_if(p > 0)::BIGINT AS n_records, coalesce(sum(w * p), 0.0) AS expected_t,
  sqrt(coalesce(sum(w * w * p * greatest(1 - p, 0)), 0.0)) AS sd FROM chances GROUP BY year, zone_iso3)
SELECT year, zone_iso3, n_records, expected_t, CASE WHEN sd < 1e-6 * expected_t THEN 0.0 ELSE sd END AS sd_t FROM totals""")
DISPLACED_LOCAL_CATCH = _with("""
rows AS (SELECT * FROM clean WHERE year BETWEEN 2010 AND 2020 AND zone_iso3 IS NOT NULL AND sciname IS NOT NULL),
both_sides AS (SELECT zone_iso3, sciname FROM rows GROUP BY ALL HAVING count(DISTINCT dwf) = 2),
yearly AS (SELECT b.zone_iso3, b.sciname, y.year,
    coalesce(sum(live_weight_t) FILTER (dwf = 'domestic'), 0.0) AS local_y, coalesce(sum(live_weight_t) FILTER (dwf = 'foreign'), 0.0) AS foreign_y
  FROM both_sides b CROSS JOIN (SELECT unnest(range(2010, 2021)) AS year) y LEFT JOIN rows r
    ON r.zone_iso3 = b.zone_iso3 AND r.sciname = b.sciname AND r.year = y.year GROUP BY ALL),
slopes AS (SELECT zone_iso3, sciname, sum(local_y) AS local_t, sum(foreign_y) AS foreign_t, regr_slope(local_y, year) AS l,
  regr_slope(foreign_y, year) AS f, max(local_y) AS most_l, max(foreign_y) AS most_f FROM yearly GROUP BY ALL),
trends AS (SELECT zone_iso3, sciname, local_t, foreign_t, CASE WHEN abs(l) < 1e-9 * most_l THEN 0.0 ELSE l END AS local_trend,
  CASE WHEN abs(f) < 1e-9 * most_f THEN 0.0 ELSE f END AS foreign_trend FROM slopes)
SELECT *, local_trend < 0 AND foreign_trend > 0 AS displaced FROM trends""")
HIGH_SEAS_FATE = _with("""
caught AS (SELECT year, country_iso3_alpha AS prod_iso3, sciname,
    coalesce(sum(live_weight_t) FILTER (lower(eez) = 'high seas'), 0.0) AS caught_t,
    CASE WHEN count(live_weight_t) = count(*) AND sum(live_weight_t) <> 0
      THEN coalesce(sum(live_weight_t) FILTER (lower(eez) = 'high seas'), 0.0) / sum(live_weight_t) END AS high_seas_share
  FROM catch GROUP BY ALL HAVING count(*) FILTER (lower(eez) = 'high seas') > 0),
fates AS (SELECT c.*, coalesce(sum(live_weight_t), 0.0) AS traded,
    coalesce(sum(live_weight_t) FILTER (source_country_iso3c <> importer_iso3c), 0.0) AS abroad,
    coalesce(sum(live_weight_t) FILTER (hs6 = '230120'), 0.0) AS fishmeal
  FROM caught c LEFT JOIN eligible e ON e.year IS NOT DISTINCT FROM c.year AND e.sciname IS NOT DISTINCT FROM c.sciname
    AND e.source_country_iso3c IS NOT DISTINCT FROM c.prod_iso3 GROUP BY ALL)
SELECT year, prod_iso3, sciname, caught_t, high_seas_share, traded * high_seas_share AS traded_t, abroad * high_seas_share AS abroad_t,
  fishmeal * high_seas_share AS fishmeal_t FROM fates""")
