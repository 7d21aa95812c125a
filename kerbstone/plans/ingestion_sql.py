"""DuckDB reference queries for the CSV ingestion jobs."""

from __future__ import annotations

from kerbstone.plans.shared_sql import render_per_column, is_decimal_sql
from kerbstone.schema import RECORD_COLUMNS

_INT_COLUMNS = (
    "accident_year",
    "number_of_vehicles",
    "number_of_casualties",
    "speed_limit",
)
_DOUBLE_COLUMNS = ("location_easting_osgr", "grid_northing")
_NULL_TOKENS = """('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '<NA>',
    '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')"""

_QUOTED_CONTENT_PATTERN = '(?:[^"]|"")*'
_QUOTED_FIELD_PATTERN = f'(?s)^"({_QUOTED_CONTENT_PATTERN})"([^"].*)?$'

CSV_PARSING_CTES = f"""
    raw AS (
        SELECT *, regexp_extract_all(',' || line_text, ',((?:"{_QUOTED_CONTENT_PATTERN})?[^,]*)', 1) AS parts
        FROM accident_csv_lines),
    unquoted AS (
        SELECT *, [CASE WHEN NOT starts_with(part, '"') THEN part
                        WHEN regexp_matches(part, '{_QUOTED_FIELD_PATTERN}')
                        THEN replace(regexp_extract(part, '{_QUOTED_FIELD_PATTERN}', 1), '""', '"')
                             || regexp_extract(part, '{_QUOTED_FIELD_PATTERN}', 2) END
                   FOR part IN parts] AS fields
        FROM raw),
    lines AS MATERIALIZED (
        SELECT *, [if(field IN {_NULL_TOKENS}, NULL, field) FOR field IN fields] AS field_values,
               CASE WHEN line_text = '' THEN 'empty'
                    WHEN fields[1] = 'accident_index' THEN 'header'
                    WHEN fields[-1] IS NULL THEN 'open_quote'
                    WHEN len(fields) < 33 THEN 'short'
                    WHEN len(fields) > 33 THEN 'long' ELSE 'complete' END AS kind
        FROM unquoted)"""

_FIELD_PROJECTION_SQL = ", ".join(
    f"field_values[{i}] AS {name}" for i, name in enumerate(RECORD_COLUMNS, start=1)
)
_IS_VALID_INT_TEMPLATE = (
    "(@ IS NULL OR regexp_full_match(@, '-?[0-9]+') AND try_cast(@ AS INT) IS NOT NULL)"
)

INGESTION_CTES = f"""
    {CSV_PARSING_CTES},
    accepted AS MATERIALIZED (
        SELECT * REPLACE ({render_per_column("@::INT AS @", _INT_COLUMNS)}, {render_per_column("@::DOUBLE AS @", _DOUBLE_COLUMNS)})
        FROM (SELECT line_id, file_name, {_FIELD_PROJECTION_SQL} FROM lines WHERE kind = 'complete')
        WHERE {render_per_column(_IS_VALID_INT_TEMPLATE, _INT_COLUMNS, " AND ")}
          AND {render_per_column(f"(@ IS NULL OR {is_decimal_sql('@')})", _DOUBLE_COLUMNS, " AND ")})"""

INGEST_ACCIDENT_CSV = f"WITH {INGESTION_CTES} SELECT * EXCLUDE (line_id) FROM accepted"

INFER_CSV_SCHEMA = f"""
WITH {CSV_PARSING_CTES},
found AS (
    SELECT generate_subscripts(field_values, 1) AS field_no, unnest(field_values) AS text
    FROM lines WHERE kind = 'complete'),
counts AS (
    SELECT field_no, count(text) AS non_null,
           count(*) FILTER (NOT {is_decimal_sql("text")}) AS non_numeric,
           bool_and(regexp_full_match(text, '-?[0-9]{{1,18}}')) AS whole
    FROM range(1, 34) numbers (field_no) LEFT JOIN found USING (field_no) GROUP BY field_no)
SELECT field_no::INT AS field_no, {list(RECORD_COLUMNS)}[field_no] AS column_name,
       CASE WHEN non_numeric > 0 THEN 'string' WHEN whole THEN 'bigint' ELSE 'double' END
           AS inferred_type,
       non_null, non_numeric
FROM counts
"""

_LINE_TYPES = ("empty", "header", "open_quote", "short", "long", "complete")

CSV_DELIVERY_AUDIT = f"""
WITH {CSV_PARSING_CTES}
SELECT file_name, count(*) AS line_count,
       {render_per_column("count(*) FILTER (kind = '@') AS @_lines", _LINE_TYPES)},
       count(*) FILTER (kind = 'complete' AND line_id > first_id) AS repeated_lines,
       first(kind ORDER BY line_id) = 'header' AS starts_with_header
FROM (SELECT *, min(line_id) OVER (PARTITION BY line_text) AS first_id FROM lines)
GROUP BY file_name
"""
