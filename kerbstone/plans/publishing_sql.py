"""DuckDB reference queries for the publishing jobs."""

from __future__ import annotations

from kerbstone.plans.shared_sql import (
    CATEGORICAL_COLUMNS,
    CODED_COLUMNS,
    NAN_TO_NULL_SQL,
    render_per_column,
    union_per_column,
)

_STRING_COLUMNS = ("accident_index", "accident_date", "accident_time")
_NUMERIC_COLUMNS = (
    "archive_ref",
    "number_of_vehicles",
    "number_of_casualties",
    "speed_limit",
)
_EMPTY_TO_NULL_TEMPLATE = "nullif(@, '') AS @"


def _column_counts_sql(
    table_name: str, source_table: str, columns: tuple[str, ...]
) -> str:
    template = f"""SELECT '{table_name}' AS table_name, '@' AS column_name, count(*) AS row_count,
                        count(@) AS non_null, count(DISTINCT @) AS distinct_values FROM {source_table}"""
    return union_per_column(template, columns)


PUBLISH_TABLES = f"""
WITH master AS (
    SELECT code AS index, {render_per_column("if(column_name = '@', label, NULL) AS @", CODED_COLUMNS)}
    FROM code_labels WHERE column_name IN {CODED_COLUMNS})
{_column_counts_sql("facts", "coded_accidents", (*_STRING_COLUMNS, *_NUMERIC_COLUMNS, *CODED_COLUMNS))}
UNION ALL {_column_counts_sql("lookup", "master", ("index", *CODED_COLUMNS))}
"""

EXPORT_ACCIDENTS_CSV = f"""
SELECT * REPLACE (
    {NAN_TO_NULL_SQL}, {render_per_column(_EMPTY_TO_NULL_TEMPLATE, (*_STRING_COLUMNS, *CATEGORICAL_COLUMNS, "first_road_number", "second_road_number"))})
FROM accidents
"""

EXPORT_IF_ABSENT = f"SELECT * REPLACE ({render_per_column(_EMPTY_TO_NULL_TEMPLATE, _STRING_COLUMNS)}) FROM coded_accidents"

EXPORT_YEARS = """
SELECT coalesce(accident_year, 0) AS file_year, count(*) AS row_count,
       count(DISTINCT source_ref) AS distinct_refs,
       coalesce(sum(number_of_casualties), 0)::BIGINT AS casualties,
       'unnamed' AS written_by, 1 AS writes, 0 AS skips
FROM accidents GROUP BY 1
"""
