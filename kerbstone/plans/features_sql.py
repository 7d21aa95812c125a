"""DuckDB reference SQL for the feature engineering jobs."""

from __future__ import annotations

from kerbstone.plans.shared_sql import (
    ACCIDENT_DATE_SQL,
    MINUTE_OF_DAY_SQL,
    IS_NIGHT_SQL,
    ONE_HOT_COLUMNS,
    IS_WEEKEND_SQL,
    render_per_column,
    unmarked,
)


def min_max_scale_sql(column: str, window: str = "()") -> str:
    min_sql = f"min({column}) OVER {window}"
    max_sql = f"max({column}) OVER {window}"
    return f"({column}::DOUBLE - {min_sql}) / coalesce(nullif({max_sql}::DOUBLE - {min_sql}, 0), 1)"


def clamp_casualties_sql(window: str = "()") -> str:
    lower_bound, upper_bound = (
        f"quantile_cont(number_of_casualties, {quantile}) OVER {window}"
        for quantile in (0.1, 0.9)
    )
    clamped = f"least(greatest(number_of_casualties, {lower_bound}), {upper_bound})"
    return f"if(number_of_casualties IS NULL, NULL, {clamped})"


def replace_vehicle_outliers_sql(window: str = "()") -> str:
    mean, stddev, median = (
        f"{agg_func}(number_of_vehicles) OVER {window}"
        for agg_func in ("avg", "stddev_samp", "median")
    )
    return (
        f"if(number_of_vehicles > {mean} + 3 * {stddev}, {median}, number_of_vehicles)"
    )


DECILES = "[0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1]"
DATE_BIN_INDEX_SQL = " + ".join(
    f"(round(edges[{edge}], 6) < day_no)::INT" for edge in range(2, 11)
)

CALENDAR_FEATURES = f"""
SELECT source_ref, {ACCIDENT_DATE_SQL} AS accident_date, week({ACCIDENT_DATE_SQL})::INT AS week_number,
       month({ACCIDENT_DATE_SQL})::INT AS month_no, {MINUTE_OF_DAY_SQL} // 60 AS hour_no,
       {IS_WEEKEND_SQL} AS isweekend, {IS_NIGHT_SQL} AS ismidnight
FROM accidents
"""

_INDICATOR_NAMES_SQL = render_per_column(
    "'@_' || " + unmarked("@"),
    (name for name in ONE_HOT_COLUMNS if name != "junction_control"),
)

ONE_HOT_ENCODE = f"""
WITH named AS (
    SELECT source_ref,
           list_sort(list_distinct([{_INDICATOR_NAMES_SQL}, 'junction_control_'
               || if(contains(junction_control, 'missing'), '-1', junction_control)])) AS ones
    FROM accidents),
vocabulary AS (SELECT list_sort(list_distinct(flatten(list(ones)))) AS known FROM named)
SELECT source_ref,
       array_to_string([list_contains(ones, name)::INT FOR name IN known], '') AS bits,
       array_to_string(ones, '|') AS indicators
FROM (SELECT *, (FROM vocabulary) AS known FROM named)
"""

ONE_HOT_TOP_JUNCTIONS = f"""
WITH top AS (
    SELECT junction_detail AS top_label,
           row_number() OVER (ORDER BY count(*) DESC, junction_detail) AS place
    FROM accidents WHERE NOT contains(junction_detail, 'missing')
    GROUP BY junction_detail QUALIFY place <= 4)
SELECT source_ref, {render_per_column("coalesce(place = @, false)::INT AS top_@", "1234")}, top_label
FROM accidents LEFT JOIN top ON top_label = junction_detail
"""

TREAT_OUTLIERS = f"""
SELECT source_ref, vehicles AS number_of_vehicles, casualties AS number_of_casualties,
       vehicles IS DISTINCT FROM a.number_of_vehicles AS vehicles_changed,
       casualties IS DISTINCT FROM a.number_of_casualties AS casualties_changed
FROM (SELECT *, {replace_vehicle_outliers_sql()} AS vehicles, {clamp_casualties_sql()} AS casualties
      FROM accidents) a
"""

MINMAX_SCALE = f"""
SELECT source_ref,
       {render_per_column(min_max_scale_sql("@") + " AS @", ("number_of_vehicles", "number_of_casualties", "speed_limit"))}
FROM accidents
"""

DATE_DECILES = f"""
WITH days AS (SELECT source_ref, {ACCIDENT_DATE_SQL} - DATE '1970-01-01' AS day_no FROM accidents),
edged AS (SELECT *, (SELECT quantile_cont(day_no, {DECILES}) FROM days) AS edges FROM days)
SELECT source_ref, {DATE_BIN_INDEX_SQL} AS binned_date,
       edges[binned_date + 1] AS binned_date_lo, edges[binned_date + 2] AS binned_date_hi
FROM edged
"""
