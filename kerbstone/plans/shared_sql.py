"""SQL fragments and helpers shared by the ``*_sql`` modules.

Those modules define each job's expected output as plain DuckDB SQL over the input tables and are
not designed to scale. The tests use them as an independent reference, so they share no logic or
constants with the jobs.
"""

from __future__ import annotations

from collections.abc import Iterable

AUTHORITY_COLUMNS = (
    "local_authority_district",
    "local_authority_ons_district",
    "local_authority_highway",
)
CODED_COLUMNS = (
    "police_force",
    "day_of_week",
    *AUTHORITY_COLUMNS,
    "pedestrian_crossing_physical_facilities",
    "light_conditions",
    "weather_conditions",
    "road_surface_conditions",
    "special_conditions_at_site",
    "carriageway_hazards",
    "did_police_officer_attend_scene_of_accident",
    "trunk_road_flag",
)
ONE_HOT_COLUMNS = (
    "accident_severity",
    "first_road_class",
    "road_type",
    "junction_control",
    "second_road_class",
    "pedestrian_crossing_human_control",
    "urban_or_rural_area",
)
CATEGORICAL_COLUMNS = (
    *CODED_COLUMNS,
    *ONE_HOT_COLUMNS,
    "junction_detail",
    "lsoa_of_accident_location",
)
MEASURES = (
    "number_of_vehicles",
    "number_of_casualties",
    "speed_limit",
    "location_easting_osgr",
    "grid_northing",
)

NAN_TO_NULL_SQL = """if(isnan(location_easting_osgr), NULL, location_easting_osgr) AS location_easting_osgr,
            if(isnan(grid_northing), NULL, grid_northing) AS grid_northing"""
IS_WEEKEND_SQL = "coalesce(day_of_week IN ('Saturday', 'Sunday'), false)::INT"


def render_per_column(
    template: str, columns: Iterable[str], separator: str = ", "
) -> str:
    """Render the template for each column, replacing ``@`` with its name, and join the results."""
    return separator.join(template.replace("@", column) for column in columns)


def union_per_column(template: str, columns: Iterable[str]) -> str:
    return render_per_column(template, columns, " UNION ALL ")


def unmarked(text: str) -> str:
    return f"CASE WHEN NOT contains({text}, 'missing') THEN {text} END"


def resolve_alias_sql(text: str, applies_to: str = "accident") -> str:
    condition = f"raw_name = {text} AND applies_to = '{applies_to}'"
    return f"coalesce((SELECT min(standard_name) FROM name_aliases WHERE {condition}), {text})"


def decode_label_sql(column: str, lookup_table: str = "code_labels") -> str:
    return f"(SELECT min(label) FROM {lookup_table} WHERE column_name = '{column}' AND code = {column})"


def trim_sql(text: str) -> str:
    whitespace_pattern = r"[\t\n\v\f\r\x85\pZ]+"
    return f"regexp_replace({text}, '^{whitespace_pattern}|{whitespace_pattern}$', '', 'g')"


def core_name_sql(name: str) -> str:
    for token in ("City of ", "East ", "West ", "North ", "South", " of "):
        name = f"replace({name}, '{token}', '')"
    return name


def is_decimal_sql(text: str) -> str:
    return rf"regexp_full_match({text}, '-?\d+(\.\d+)?')"


def parse_date_sql(text: str) -> str:
    return rf"""CASE WHEN regexp_full_match({text}, '\d\d?/\d\d?/[1-9]\d\d\d')
                     THEN try_strptime({text}, '%d/%m/%Y')::DATE
                     WHEN regexp_full_match({text}, '[1-9]\d\d\d-\d\d-\d\d')
                     THEN try_strptime({text}, '%Y-%m-%d')::DATE END"""


ACCIDENT_DATE_SQL = parse_date_sql("accident_date")
_HOURS, _MINUTES = (
    f"try_cast(split_part(accident_time, ':', {n}) AS INT)" for n in (1, 2)
)
MINUTE_OF_DAY_SQL = rf"""CASE WHEN regexp_full_match(accident_time, '\d\d?:\d\d?')
                    AND {_HOURS} < 24 AND {_MINUTES} < 60 THEN {_HOURS} * 60 + {_MINUTES} END"""
IS_NIGHT_SQL = f"coalesce({MINUTE_OF_DAY_SQL} BETWEEN 1 AND 299, false)::INT"

FIRST_RECORDS_SQL = """
    SELECT * FROM accidents WHERE accident_index IS NOT NULL
    QUALIFY source_ref = min(source_ref) OVER (PARTITION BY accident_index)"""
LATEST_UPDATES_SQL = """
    SELECT * FROM accident_updates WHERE accident_index IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY accident_index ORDER BY received_at DESC, update_id DESC) = 1"""
NEW_RECORDS_SQL = (
    "SELECT DISTINCT * FROM accident_updates WHERE change_type <> 'withdrawal'"
)
