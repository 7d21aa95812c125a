"""DuckDB reference queries for the preparation jobs."""

from __future__ import annotations

from kerbstone.plans.cleaning_sql import (
    HAS_EARLY_FIELDS,
    HAS_LATE_FIELDS,
    cleaning_ctes,
)
from kerbstone.plans.features_sql import (
    DECILES,
    DATE_BIN_INDEX_SQL,
    clamp_casualties_sql,
    min_max_scale_sql,
    replace_vehicle_outliers_sql,
)
from kerbstone.plans.shared_sql import (
    AUTHORITY_COLUMNS,
    CODED_COLUMNS,
    ACCIDENT_DATE_SQL,
    IS_NIGHT_SQL,
    ONE_HOT_COLUMNS,
    IS_WEEKEND_SQL,
    resolve_alias_sql,
    render_per_column,
)

DEDUP_COLUMNS_SQL = f"""number_of_vehicles, number_of_casualties, accident_date, accident_time,
    first_road_number, second_road_number, speed_limit, lsoa_of_accident_location,
    {render_per_column("@", CODED_COLUMNS)}, week_number, indicators, isweekend, ismidnight"""
OUTPUT_COLUMNS_SQL = f"accident_index, location_easting_osgr, grid_northing, {DEDUP_COLUMNS_SQL}, binned_date"
_ENCODE_TEMPLATE = "if(@ IS NULL, NULL, dense_rank() OVER (PARTITION BY scope ORDER BY @) - 1)::INT AS @"


def preparation_ctes(scope: str, extra_dedup_keys: str = "0") -> str:
    """Build the CTEs ending in ``prepared``, fitting all statistics per ``scope`` partition."""
    window_spec = "(PARTITION BY scope)"
    return f"""
    {cleaning_ctes(scope)},
    top_junctions AS (
        SELECT scope, junction_detail, 'junction_detail_' || junction_detail AS junction
        FROM cleaned WHERE junction_detail IS NOT NULL GROUP BY scope, junction_detail
        QUALIFY rank() OVER (PARTITION BY scope ORDER BY count(*) DESC, junction_detail) <= 4),
    treated AS MATERIALIZED (
        SELECT * REPLACE (
                   {replace_vehicle_outliers_sql(window_spec)} AS number_of_vehicles,
                   {clamp_casualties_sql(window_spec)} AS number_of_casualties,
                   {render_per_column(resolve_alias_sql("@") + " AS @", AUTHORITY_COLUMNS)}, {ACCIDENT_DATE_SQL} AS accident_date),
               {IS_WEEKEND_SQL} AS isweekend, {IS_NIGHT_SQL} AS ismidnight,
               coalesce(array_to_string(
                   list_sort([{render_per_column("'@_' || @", ONE_HOT_COLUMNS)}, junction]), '|'), '') AS indicators
        FROM cleaned LEFT JOIN top_junctions USING (scope, junction_detail)),
    encoded AS MATERIALIZED (
        SELECT * REPLACE (
                   {render_per_column(_ENCODE_TEMPLATE, CODED_COLUMNS)},
                   {render_per_column(min_max_scale_sql("@", window_spec) + " AS @", ("number_of_vehicles", "speed_limit"))}),
               week(accident_date)::INT AS week_number, accident_date - DATE '1970-01-01' AS day_no
        FROM treated),
    survivors AS MATERIALIZED (
        FROM encoded QUALIFY source_ref = min(source_ref) OVER (
            PARTITION BY scope, {DEDUP_COLUMNS_SQL}, {extra_dedup_keys})),
    prepared AS MATERIALIZED (
        SELECT *, {DATE_BIN_INDEX_SQL} AS binned_date
        FROM survivors JOIN (
            SELECT scope, quantile_cont(day_no, {DECILES}) AS edges FROM survivors GROUP BY scope
        ) USING (scope))"""


PREPARE_ACCIDENTS = f"WITH {preparation_ctes('0')} SELECT source_ref, {OUTPUT_COLUMNS_SQL} FROM prepared"

PREPARE_EACH_YEAR = f"""
WITH {preparation_ctes("accident_year")}
SELECT source_ref, accident_year, {OUTPUT_COLUMNS_SQL} FROM prepared
"""

ROW_LOSS_AUDIT = f"""
WITH {preparation_ctes("0")},
fates AS (
    SELECT source_ref,
           CASE WHEN NOT {HAS_EARLY_FIELDS} THEN 'lost_early'
                WHEN NOT {HAS_LATE_FIELDS} THEN 'lost_late'
                WHEN source_ref IN (SELECT source_ref FROM prepared) THEN 'kept'
                ELSE 'lost_duplicate' END AS fate
    FROM normalized)
SELECT coalesce(police_force, '(none)') AS police_force, count(*) AS input_rows,
       count(*) FILTER (fate = 'lost_early') AS lost_early,
       count(*) FILTER (fate = 'lost_late') AS lost_late,
       count(*) FILTER (fate = 'lost_duplicate') AS lost_duplicate,
       count(*) FILTER (fate = 'kept') AS kept
FROM accidents JOIN fates USING (source_ref) GROUP BY 1
"""
