"""DuckDB reference SQL for the imputation jobs."""

from __future__ import annotations

from kerbstone.plans.cleaning_sql import CROSSING_FILL_COLUMNS, mode, normalized
from kerbstone.plans.shared_sql import (
    CATEGORICAL_COLUMNS,
    NEW_RECORDS_SQL,
    render_per_column,
    unmarked,
)

_FACILITIES, _CONTROL = CROSSING_FILL_COLUMNS
_LSOA = "lsoa_of_accident_location"
_GROUP_KEY_BY_TARGET = {
    "road_type": "first_road_class",
    "trunk_road_flag": "speed_limit",
    "weather_conditions": "road_surface_conditions",
}


def _nullify_unknowns_sql(source: str) -> str:
    replacements = render_per_column(
        unmarked("@") + " AS @", (name for name in CATEGORICAL_COLUMNS if name != _LSOA)
    )
    return f"SELECT * REPLACE ({replacements}, nullif({unmarked(_LSOA)}, '-1') AS {_LSOA}) FROM {source}"


def _impute_group_modes_sql(group_key_by_target: dict[str, str]) -> str:
    return ", ".join(
        f"coalesce(r.{target}, {mode('keyed', target, f'm.{key} = r.{key}')}) AS {target}"
        for target, key in group_key_by_target.items()
    )


_HISTORY_CTES = f"""
    known AS MATERIALIZED ({_nullify_unknowns_sql("accidents")}),
    keyed AS MATERIALIZED (
        SELECT * REPLACE (coalesce({_CONTROL}, {mode("known", _CONTROL, "true")}) AS {_CONTROL})
        FROM known)"""

_GROUPED_VALUES_SQL = " UNION ALL ".join(
    f"SELECT '{target}', {key}::VARCHAR, {target} FROM keyed"
    for target, key in {
        **_GROUP_KEY_BY_TARGET,
        _FACILITIES: _CONTROL,
        _LSOA: "local_authority_district",
    }.items()
)

FIT_IMPUTATION_MODES = f"""
WITH {_HISTORY_CTES},
votes (target_column, group_value, mode_value) AS (
    {_GROUPED_VALUES_SQL}
    UNION ALL SELECT '{_CONTROL}', '*', {_CONTROL} FROM known
    UNION ALL SELECT 'junction_detail', '*', junction_detail FROM known
              WHERE second_road_class = '-1'),
counts AS (
    SELECT *, count(*) AS mode_count FROM votes
    WHERE group_value IS NOT NULL AND mode_value IS NOT NULL GROUP BY ALL)
SELECT *, (sum(mode_count) OVER (PARTITION BY target_column, group_value))::BIGINT AS known_count,
       count(*) OVER (PARTITION BY target_column, group_value, mode_count) > 1 AS tied
FROM counts
QUALIFY row_number() OVER (
    PARTITION BY target_column, group_value ORDER BY mode_count DESC, mode_value) = 1
"""

_IMPUTED_COUNT_SQL = render_per_column(
    "(f.@ IS DISTINCT FROM k.@)::INT",
    (*_GROUP_KEY_BY_TARGET, *CROSSING_FILL_COLUMNS),
    " + ",
)

FILL_GROUP_MODES = f"""
WITH {_HISTORY_CTES},
filled AS (
    SELECT source_ref, {_impute_group_modes_sql(_GROUP_KEY_BY_TARGET)}, {_CONTROL}, {_impute_group_modes_sql({_FACILITIES: _CONTROL})}
    FROM keyed r)
SELECT f.*, {_IMPUTED_COUNT_SQL} AS filled_columns FROM filled f JOIN known k USING (source_ref)
"""

FILL_JUNCTION_DETAIL = f"""
WITH normalized AS ({normalized("accidents")})
SELECT source_ref, coalesce(given, fill) AS junction_detail,
       given IS NULL AND fill IS NOT NULL AS was_filled
FROM (SELECT source_ref, junction_detail AS given,
             {mode("normalized", "junction_detail", "m.second_road_number = -1")} AS fill
      FROM normalized)
"""

FILL_LSOA_BY_DISTRICT = f"""
WITH {_HISTORY_CTES},
offered AS (
    SELECT source_ref, {_LSOA} AS given, local_authority_district AS district,
           {mode("known", _LSOA, "m.local_authority_district = r.local_authority_district")} AS fill
    FROM known r)
SELECT source_ref, coalesce(given, fill, if(district IS NULL, NULL, 'Not Available')) AS {_LSOA},
       CASE WHEN given IS NOT NULL THEN 'given' WHEN district IS NULL THEN 'none'
            WHEN fill IS NULL THEN 'default' ELSE 'mode' END AS origin
FROM offered
"""

IMPUTE_UPDATES_FROM_SAVED_MODES = f"""
WITH {_HISTORY_CTES}
SELECT update_id, {_impute_group_modes_sql(_GROUP_KEY_BY_TARGET)},
       coalesce(did_police_officer_attend_scene_of_accident, 'No')
           AS did_police_officer_attend_scene_of_accident
FROM ({_nullify_unknowns_sql(f"({NEW_RECORDS_SQL})")}) r
"""
