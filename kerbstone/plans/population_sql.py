"""DuckDB reference queries for the population jobs.

SQL has no HTML parser, so these handle only the statistics site's usual markup and entities.
"""

from __future__ import annotations

from kerbstone.plans.shared_sql import (
    resolve_alias_sql,
    decode_label_sql,
    core_name_sql,
    trim_sql,
)

_HTML_ENTITIES = {
    "&nbsp;": 160,
    "&#x27;": 39,
    "&ocirc;": 244,
    "&#233;": 233,
    "&amp;": 38,
}


def _html_to_text_sql(html_column: str) -> str:
    text_sql = f"regexp_replace({html_column}, '<[^>]*>', '', 'g')"
    for entity, code_point in _HTML_ENTITIES.items():
        text_sql = f"replace({text_sql}, '{entity}', chr({code_point}))"
    return trim_sql(text_sql)


POPULATION_LISTING_CTES = f"""
    tables AS (
        SELECT page_id, regexp_extract(
            regexp_extract(html, '(?s)<section id="adminareas">(.*?)</section>', 1),
            '(?s)<table[^>]* id="tl"[^>]*>(.*?)</table>', 1) AS content
        FROM population_pages),
    sections AS (
        SELECT page_id, regexp_extract_all(array_to_string(regexp_extract_all(
            content, '(?s)<tbody class="(?:[^"]* )?admin2(?: [^"]*)?">(.*?)</tbody>', 1), ''),
            '(?s)<tr>(.*?)</tr>', 1) AS table_rows
        FROM tables),
    cells AS (
        SELECT page_id, generate_subscripts(table_rows, 1) - 1 AS pos, unnest(table_rows) AS tr
        FROM sections),
    contents AS (
        SELECT page_id, pos,
               regexp_extract_all(split_part(tr, '</td>', 1), '(?s)<a[ >].*?</a>')[1] AS link,
               regexp_extract(tr, '(?s)class="rpop prio3"[^>]*>(.*?)</td>', 1) AS figure
        FROM cells),
    texts AS (
        SELECT *, {_html_to_text_sql("link")} AS linked, replace({_html_to_text_sql("figure")}, ',', '') AS digits
        FROM contents),
    listed AS MATERIALIZED (
        SELECT page_id, pos::INT AS pos, {resolve_alias_sql("linked", "page")} AS name,
               digits::BIGINT AS population
        FROM texts WHERE linked IS NOT NULL AND regexp_full_match(digits, '[0-9]{{1,18}}'))"""


def enrichment_ctes(facts_table: str, lookup_table: str) -> str:
    """Build the CTEs that add district populations to ``facts_table``, ending in ``enriched``."""
    return f"""
    {POPULATION_LISTING_CTES},
    named AS MATERIALIZED (
        FROM (SELECT *, {decode_label_sql("local_authority_district", lookup_table)} AS district FROM {facts_table})
        WHERE district IS NOT NULL),
    matches AS (
        SELECT district, first(population ORDER BY name <> district, page_id, pos) AS matched,
               first(name ORDER BY name <> district, page_id, pos) AS matched_name
        FROM (SELECT DISTINCT district FROM named)
        JOIN listed ON name = district OR contains(district, {core_name_sql("name")})
        GROUP BY district),
    populated AS (
        SELECT *, coalesce(matched, sum(matched) OVER () // count(matched) OVER ()) AS inhabitants
        FROM named LEFT JOIN matches USING (district)),
    enriched AS MATERIALIZED (
        SELECT * EXCLUDE (matched),
               (inhabitants - min(inhabitants) OVER ())
               / greatest(max(inhabitants) OVER () - min(inhabitants) OVER (), 1) AS population
        FROM populated)"""


EXTRACT_POPULATION_TABLE = f"WITH {POPULATION_LISTING_CTES} FROM listed"

POPULATION_CONFLICTS = f"""
WITH {POPULATION_LISTING_CTES}
SELECT name, count(*) AS entries, count(DISTINCT page_id) AS pages,
       count(DISTINCT population) AS distinct_values, min(population) AS lowest,
       max(population) AS highest, first(population ORDER BY page_id, pos) AS first_population
FROM listed GROUP BY name HAVING distinct_values > 1
"""

ENRICH_POPULATION = f"""
WITH {enrichment_ctes("coded_accidents", "code_labels")}
SELECT * EXCLUDE (district, matched_name, inhabitants) FROM enriched
"""

ARCHIVE_POPULATION_MATCHES = f"""
WITH {enrichment_ctes("coded_accidents", "code_labels")}
SELECT local_authority_district, district, count(*) AS accidents,
       CASE WHEN matched_name = district THEN 'exact'
            WHEN matched_name <> district THEN 'substring' ELSE 'none' END AS match_kind,
       matched_name, inhabitants::BIGINT AS inhabitants, population
FROM enriched GROUP BY ALL
"""
