"""DuckDB reference SQL for the cleaning jobs."""

from __future__ import annotations

from kerbstone.plans.shared_sql import (
    CATEGORICAL_COLUMNS,
    NAN_TO_NULL_SQL,
    render_per_column,
    is_decimal_sql,
    unmarked,
)

_MISSING_MARKER_COLUMNS = [
    name
    for name in (*CATEGORICAL_COLUMNS, "accident_date", "accident_time")
    if name
    not in ("junction_control", "second_road_class", "lsoa_of_accident_location")
]

HAS_EARLY_FIELDS = (
    "(location_easting_osgr IS NOT NULL AND road_surface_conditions IS NOT NULL)"
)
HAS_LATE_FIELDS = """(first_road_number IS NOT NULL AND second_road_number IS NOT NULL
    AND light_conditions IS NOT NULL AND carriageway_hazards IS NOT NULL
    AND special_conditions_at_site IS NOT NULL)"""


def normalized(source: str) -> str:
    return f"""
    SELECT * REPLACE (
        {NAN_TO_NULL_SQL}, {render_per_column(unmarked("@") + " AS @", _MISSING_MARKER_COLUMNS)},
        CASE WHEN first_road_class IN ('C', 'Unclassified') THEN 0
             WHEN {is_decimal_sql("first_road_number")} THEN first_road_number::DOUBLE
        END AS first_road_number,
        CASE WHEN second_road_class IN ('C', 'Unclassified') THEN 0
             WHEN second_road_class = '-1' THEN -1
             WHEN {is_decimal_sql("second_road_number")} THEN second_road_number::DOUBLE
        END AS second_road_number,
        if(second_road_class = '-1', 'Not Present', {unmarked("second_road_class")})
            AS second_road_class,
        if(contains(junction_control, 'missing'), '-1', junction_control) AS junction_control,
        nullif({unmarked("lsoa_of_accident_location")}, '-1') AS lsoa_of_accident_location)
    FROM {source}"""


def mode(table: str, target: str, condition: str) -> str:
    """Return a subquery for the mode of ``target`` over the rows matching ``condition``.

    The table is aliased as ``m``, and the condition may reference the outer row as ``r``.
    """
    return f"""(SELECT m.{target} FROM {table} m WHERE m.{target} IS NOT NULL AND {condition}
                GROUP BY m.{target} ORDER BY count(*) DESC, m.{target} LIMIT 1)"""


def _impute_sql(table: str, target: str, condition: str, default: str = "NULL") -> str:
    mode_sql = mode(table, target, f"m.scope = r.scope AND {condition}")
    return f"coalesce(r.{target}, {mode_sql}, {default}) AS {target}"


def _impute_by_key_sql(target: str, key: str, default: str = "NULL") -> str:
    return _impute_sql("part_filled", target, f"m.{key} = r.{key}", default)


def cleaning_ctes(scope: str) -> str:
    """Return the CTEs that build ``cleaned``, with modes fitted per value of ``scope``."""
    default_lsoa = "if(r.local_authority_district IS NULL, NULL, 'Not Available')"
    return f"""
    normalized AS (SELECT *, {scope} AS scope FROM ({normalized("accidents")})),
    usable AS MATERIALIZED (FROM normalized WHERE scope IS NOT NULL AND {HAS_EARLY_FIELDS}),
    part_filled AS MATERIALIZED (
        SELECT * REPLACE (
            coalesce(did_police_officer_attend_scene_of_accident, 'No')
                AS did_police_officer_attend_scene_of_accident,
            {_impute_sql("usable", "junction_detail", "m.second_road_number = -1")},
            {_impute_sql("usable", "pedestrian_crossing_human_control", "true")})
        FROM usable r),
    cleaned AS MATERIALIZED (
        SELECT * REPLACE (
            {_impute_by_key_sql("road_type", "first_road_class")},
            {_impute_by_key_sql("trunk_road_flag", "speed_limit")},
            {_impute_by_key_sql("weather_conditions", "road_surface_conditions")},
            {_impute_by_key_sql("lsoa_of_accident_location", "local_authority_district", default_lsoa)},
            {_impute_by_key_sql(*CROSSING_FILL_COLUMNS)})
        FROM part_filled r WHERE {HAS_LATE_FIELDS})"""


CROSSING_FILL_COLUMNS = (
    "pedestrian_crossing_physical_facilities",
    "pedestrian_crossing_human_control",
)

NORMALIZE_MISSING_MARKERS = normalized("accidents")

CLEAN_ACCIDENTS = f"WITH {cleaning_ctes('0')} SELECT * EXCLUDE (scope) FROM cleaned"

NON_NUMERIC_ROAD_NUMBERS = f"""
WITH numbers (column_name, value) AS (
    SELECT 'first_road_number', first_road_number FROM accidents
    WHERE coalesce(first_road_class, '') NOT IN ('C', 'Unclassified')
    UNION ALL
    SELECT 'second_road_number', second_road_number FROM accidents
    WHERE coalesce(second_road_class, '') NOT IN ('C', 'Unclassified', '-1'))
SELECT *, count(*) AS row_count FROM numbers WHERE NOT {is_decimal_sql("value")} GROUP BY ALL
"""
