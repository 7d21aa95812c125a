"""DuckDB reference SQL for the job that appends reports to the feature table."""

from __future__ import annotations

from kerbstone.plans.cleaning_sql import (
    CROSSING_FILL_COLUMNS,
    HAS_EARLY_FIELDS,
    HAS_LATE_FIELDS,
    mode,
    normalized,
)
from kerbstone.plans.features_sql import DATE_BIN_INDEX_SQL
from kerbstone.plans.preparation_sql import (
    DEDUP_COLUMNS_SQL,
    OUTPUT_COLUMNS_SQL,
    preparation_ctes,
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


def _impute_sql(table: str, column: str, condition: str, default: str = "NULL") -> str:
    return (
        f"coalesce(r.{column}, {mode(table, column, condition)}, {default}) AS {column}"
    )


def _impute_by_key_sql(column: str, key: str, default: str = "NULL") -> str:
    return _impute_sql("part_filled", column, f"m.{key} = r.{key}", default)


_LSOA_FALLBACK_SQL = """(SELECT min('Not Available') FROM usable m
               WHERE m.local_authority_district = r.local_authority_district)"""
_INDICATOR_TEMPLATE = "if(@ IN (SELECT @ FROM cleaned), '@_' || @, NULL)"
_ENCODE_TEMPLATE = "(SELECT min(e.@) FROM encoded e JOIN treated t USING (source_ref) WHERE t.@ = r.@) AS @"
_SCALE_TEMPLATE = """(@ - (SELECT min(@) FROM treated))
    / (SELECT if(max(@) > min(@), max(@) - min(@), 1) FROM treated) AS @"""

APPEND_PREPARED_REPORTS = f"""
WITH {preparation_ctes("0")},
limits AS (
    SELECT avg(number_of_vehicles) + 3 * stddev_samp(number_of_vehicles) AS cutoff,
           quantile_cont(number_of_vehicles::DOUBLE, 0.5) AS middle,
           quantile_cont(number_of_casualties::DOUBLE, 0.1) AS low,
           quantile_cont(number_of_casualties::DOUBLE, 0.9) AS high
    FROM cleaned),
new_usable AS MATERIALIZED (
    FROM ({normalized("(SELECT DISTINCT * FROM accident_updates WHERE change_type = 'report')")})
    WHERE {HAS_EARLY_FIELDS} AND {HAS_LATE_FIELDS}),
new_part_filled AS MATERIALIZED (
    SELECT * REPLACE (
        coalesce(did_police_officer_attend_scene_of_accident, 'No')
            AS did_police_officer_attend_scene_of_accident,
        {_impute_sql("usable", "junction_detail", "m.second_road_number = -1")},
        {_impute_sql("usable", "pedestrian_crossing_human_control", "true")})
    FROM new_usable r),
new_cleaned AS MATERIALIZED (
    SELECT * REPLACE (
        {_impute_by_key_sql("road_type", "first_road_class")},
        {_impute_by_key_sql("trunk_road_flag", "speed_limit")},
        {_impute_by_key_sql("weather_conditions", "road_surface_conditions")},
        {_impute_by_key_sql("lsoa_of_accident_location", "local_authority_district", _LSOA_FALLBACK_SQL)},
        {_impute_by_key_sql(*CROSSING_FILL_COLUMNS)})
    FROM new_part_filled r),
new_treated AS MATERIALIZED (
    SELECT * REPLACE (
               if(number_of_vehicles > cutoff, middle, number_of_vehicles) AS number_of_vehicles,
               CASE WHEN number_of_casualties < low THEN low
                    WHEN number_of_casualties > high THEN high
                    ELSE number_of_casualties END AS number_of_casualties,
               {render_per_column(resolve_alias_sql("@") + " AS @", AUTHORITY_COLUMNS)}, {ACCIDENT_DATE_SQL} AS accident_date),
           {IS_WEEKEND_SQL} AS isweekend, {IS_NIGHT_SQL} AS ismidnight,
           coalesce(array_to_string(
               list_sort([{render_per_column(_INDICATOR_TEMPLATE, ONE_HOT_COLUMNS)}, junction]), '|'), '') AS indicators
    FROM limits, new_cleaned LEFT JOIN top_junctions USING (junction_detail)),
new_encoded AS MATERIALIZED (
    SELECT * REPLACE ({render_per_column(_ENCODE_TEMPLATE, CODED_COLUMNS)}, {render_per_column(_SCALE_TEMPLATE, ("number_of_vehicles", "speed_limit"))}),
           week(accident_date)::INT AS week_number, accident_date - DATE '1970-01-01' AS day_no,
           (SELECT any_value(edges) FROM prepared) AS edges
    FROM new_treated r),
firsts AS (
    SELECT min(update_id) AS update_id
    FROM (SELECT update_id, {DEDUP_COLUMNS_SQL} FROM new_encoded
          UNION ALL SELECT NULL, {DEDUP_COLUMNS_SQL} FROM prepared)
    GROUP BY {DEDUP_COLUMNS_SQL} HAVING count(update_id) = count(*))
SELECT update_id, {OUTPUT_COLUMNS_SQL}
FROM (SELECT *, {DATE_BIN_INDEX_SQL} AS binned_date FROM new_encoded JOIN firsts USING (update_id))
"""
