"""DuckDB reference queries for the data quality and profiling jobs."""

from __future__ import annotations

from kerbstone.plans.shared_sql import (
    ACCIDENT_DATE_SQL,
    MINUTE_OF_DAY_SQL,
    NAN_TO_NULL_SQL,
    is_decimal_sql,
    union_per_column,
)
from kerbstone.schema import RECORD_COLUMNS

_COLUMNS = ["source_ref", *RECORD_COLUMNS]

VALIDATE_ACCIDENTS = f"""
SELECT source_ref, 'key_null' AS rule_name, accident_index AS bad_value FROM accidents
WHERE accident_index IS NULL
UNION ALL SELECT source_ref, 'key_repeated', accident_index FROM accidents a
WHERE EXISTS (FROM accidents WHERE accident_index = a.accident_index AND source_ref < a.source_ref)
UNION ALL SELECT source_ref, 'first_road_number', first_road_number FROM accidents
WHERE NOT {is_decimal_sql("first_road_number")}
  AND coalesce(first_road_class, '') NOT IN ('C', 'Unclassified')
UNION ALL SELECT source_ref, 'second_road_number', second_road_number FROM accidents
WHERE NOT {is_decimal_sql("second_road_number")}
  AND coalesce(second_road_class, '') NOT IN ('C', 'Unclassified', '-1')
UNION ALL SELECT source_ref, 'date', accident_date FROM accidents WHERE {ACCIDENT_DATE_SQL} IS NULL
UNION ALL SELECT source_ref, 'time', accident_time FROM accidents WHERE {MINUTE_OF_DAY_SQL} IS NULL
UNION ALL SELECT source_ref, 'weekday', day_of_week FROM accidents
WHERE dayname({ACCIDENT_DATE_SQL}) <> coalesce(day_of_week, '')
"""

_PROFILE_TEMPLATE = f"""
SELECT '@' AS column_name, list_position({_COLUMNS}, '@') AS column_no,
       CASE typeof(min(v)) WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
            ELSE lower(typeof(min(v))) END AS data_type,
       count(*) AS row_count, count(v) AS non_null, count(DISTINCT v) AS distinct_values,
       count(*) FILTER (contains(v::VARCHAR, 'missing')) AS marker_values,
       if(data_type = 'string', max(length(v::VARCHAR)), NULL)::INT AS max_length
FROM (SELECT @ AS v FROM known)"""

PROFILE_COLUMNS = f"""
WITH known AS (SELECT * REPLACE ({NAN_TO_NULL_SQL}) FROM accidents) {union_per_column(_PROFILE_TEMPLATE, _COLUMNS)}
"""

PREVIEW_ROWS = f"""
SELECT (row_number() OVER (ORDER BY source_ref))::INT AS place, * REPLACE ({NAN_TO_NULL_SQL})
FROM accidents QUALIFY place <= 5
"""

SELECT_CATEGORICAL_COLUMNS = f"""
SELECT * EXCLUDE (source_ref, accident_year, location_easting_osgr, grid_northing, speed_limit,
                  number_of_vehicles, number_of_casualties, first_road_number, second_road_number)
         REPLACE ({ACCIDENT_DATE_SQL} AS accident_date)
FROM accidents
"""

MISSING_VALUES_BY_FORCE = union_per_column(
    """
    SELECT police_force, '@' AS column_name, count(*) AS row_count,
           count(*) - count(@) AS null_values,
           count(*) FILTER (contains(@, 'missing') OR starts_with('@', 'lsoa') AND @ = '-1')
               AS marker_values,
           (null_values + marker_values) / row_count AS missing_share
    FROM accidents WHERE police_force IS NOT NULL GROUP BY police_force
    """,
    (
        "road_type",
        "junction_detail",
        "pedestrian_crossing_human_control",
        "pedestrian_crossing_physical_facilities",
        "light_conditions",
        "weather_conditions",
        "road_surface_conditions",
        "special_conditions_at_site",
        "carriageway_hazards",
        "did_police_officer_attend_scene_of_accident",
        "trunk_road_flag",
        "lsoa_of_accident_location",
    ),
)

REPEATED_ACCIDENT_KEYS = f"""
SELECT accident_index, count(*) AS row_count,
       count(DISTINCT ({", ".join(RECORD_COLUMNS)})) AS versions, versions > 1 AS conflicting,
       min(source_ref) AS first_ref, max(source_ref) AS last_ref
FROM (SELECT * REPLACE ({NAN_TO_NULL_SQL}) FROM accidents)
WHERE accident_index IS NOT NULL GROUP BY accident_index HAVING row_count > 1
"""
