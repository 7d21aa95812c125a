"""DuckDB reference queries for the place name jobs."""

from __future__ import annotations

import string

from kerbstone.plans.shared_sql import (
    AUTHORITY_COLUMNS,
    ACCIDENT_DATE_SQL,
    resolve_alias_sql,
    render_per_column,
    core_name_sql,
    trim_sql,
    unmarked,
)

DISTRICT_SQL = unmarked(resolve_alias_sql("local_authority_district"))

CENSUS_ENTRY_CTES = f"""
    census AS (
        SELECT entry_no, {trim_sql("area_name")} AS bare_name,
               {trim_sql("replace(population_text, ',', '')")} AS digits
        FROM census_areas),
    entries AS MATERIALIZED (
        SELECT entry_no, {resolve_alias_sql("bare_name", "page")} AS name, digits::BIGINT AS population
        FROM census WHERE bare_name IS NOT NULL AND regexp_full_match(digits, '[0-9]{{1,18}}'))"""

NAME_MATCH_CTES = f"""
    candidates AS (
        SELECT district, if(name = district, 'exact', 'substring') AS kind, entries.*
        FROM districts JOIN entries ON name = district OR contains(district, {core_name_sql("name")})),
    matches AS (
        SELECT *, count(*) OVER (PARTITION BY district, kind) AS rivals FROM candidates
        QUALIFY row_number() OVER (PARTITION BY district ORDER BY kind, entry_no) = 1)"""

_DISTRICT_CTES = f"""
    {CENSUS_ENTRY_CTES},
    located AS MATERIALIZED (SELECT *, {DISTRICT_SQL} AS district FROM accidents),
    districts AS (
        SELECT district, count(*) AS row_count
        FROM located WHERE district IS NOT NULL GROUP BY district)"""

STANDARDIZE_AUTHORITY_NAMES = f"""
SELECT s.*, {render_per_column("(s.@ IS DISTINCT FROM a.@)::INT", AUTHORITY_COLUMNS, " + ")} AS changed_columns
FROM (SELECT source_ref, {render_per_column(resolve_alias_sql("@") + " AS @", AUTHORITY_COLUMNS)} FROM accidents) s
JOIN accidents a USING (source_ref)
"""

DISTRICT_MISMATCHES = f"""
SELECT *, concat_ws(' , ', ons_district, district) AS mismatch
FROM (SELECT source_ref, {resolve_alias_sql(unmarked("local_authority_district"))} AS district,
             {resolve_alias_sql(unmarked("local_authority_ons_district"))} AS ons_district
      FROM accidents)
WHERE district IS DISTINCT FROM ons_district
"""

JOIN_POPULATION_EXACT = f"""
WITH {_DISTRICT_CTES}
SELECT source_ref, district, entry_no, population FROM located LEFT JOIN entries ON name = district
"""

MATCH_DISTRICT_NAMES = f"""
WITH {_DISTRICT_CTES}, {NAME_MATCH_CTES}
SELECT district, row_count, coalesce(kind, 'none') AS match_kind, coalesce(rivals, 0) AS candidates,
       entry_no, name AS matched_name, population
FROM districts LEFT JOIN matches USING (district)
"""


def _normalize_name_sql(column: str) -> str:
    return f"translate({trim_sql(column)}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


def _to_single_byte_sql(column: str) -> str:
    """Map each character to one byte via the pair's ``alphabet``, as DuckDB counts edits in bytes."""
    encoded_chars_sql = f"[chr(list_position(alphabet, c)) FOR c IN string_split({column}, '') IF c <> '']"
    return f"array_to_string({encoded_chars_sql}, '')"


SUGGEST_DISTRICT_ALIASES = f"""
WITH {_DISTRICT_CTES},
unlisted AS (
    SELECT *, {_normalize_name_sql("district")} AS given FROM districts
    WHERE district NOT IN (SELECT name FROM entries)),
pairs AS (
    SELECT *, list_sort(list_distinct(string_split(given || known, ''))) AS alphabet
    FROM unlisted JOIN (SELECT *, {_normalize_name_sql("name")} AS known FROM entries)
      ON abs(length(given) - length(known)) <= 2),
nearest AS (
    SELECT district, name,
           levenshtein({_to_single_byte_sql("given")}, {_to_single_byte_sql("known")})::INT AS distance
    FROM pairs WHERE distance <= 2
    QUALIFY row_number() OVER (PARTITION BY district ORDER BY distance, entry_no) = 1)
SELECT district, row_count, name AS suggested_name, distance
FROM unlisted LEFT JOIN nearest USING (district)
"""

DISTRICT_ACCIDENT_RATES = f"""
WITH {_DISTRICT_CTES},
totals AS (
    SELECT district, year({ACCIDENT_DATE_SQL})::INT AS calendar_year, count(*) AS accidents,
           coalesce(sum(number_of_casualties), 0)::BIGINT AS casualties
    FROM located WHERE district IS NOT NULL AND calendar_year IS NOT NULL GROUP BY ALL),
populations AS (
    SELECT name AS district, arg_min(population, entry_no) AS population FROM entries GROUP BY 1),
rates AS (
    SELECT *, accidents * 100000 / nullif(population, 0) AS rate
    FROM totals LEFT JOIN populations USING (district))
SELECT *, if(rate IS NULL, NULL,
             rank() OVER (PARTITION BY calendar_year ORDER BY rate DESC, district))::INT AS place
FROM rates
"""
