"""DuckDB reference SQL for the duplicate detection and deduplication jobs."""

from __future__ import annotations

from kerbstone.plans.shared_sql import (
    CATEGORICAL_COLUMNS,
    ACCIDENT_DATE_SQL,
    MINUTE_OF_DAY_SQL,
    NAN_TO_NULL_SQL,
    render_per_column,
)

_DUPLICATE_GROUPS_CTE = f"""
WITH copies AS (
    SELECT *, min(source_ref) OVER same AS first_ref, count(*) OVER same AS group_size
    FROM accidents
    WINDOW same AS (
        PARTITION BY {render_per_column("@", CATEGORICAL_COLUMNS)}, number_of_vehicles, number_of_casualties,
                     accident_date, accident_time, first_road_number, second_road_number,
                     speed_limit))"""

FIND_DUPLICATE_RECORDS = f"""{_DUPLICATE_GROUPS_CTE}
SELECT source_ref, accident_index, first_ref, group_size,
       row_number() OVER (PARTITION BY first_ref ORDER BY source_ref) AS copy_no
FROM copies WHERE group_size > 1
"""

COUNT_DUPLICATES = f"""{_DUPLICATE_GROUPS_CTE}
SELECT coalesce(police_force, '(none)') AS police_force, count(*) AS row_count,
       count(*) FILTER (group_size > 1 AND source_ref = first_ref) AS duplicate_groups,
       count(*) FILTER (source_ref > first_ref) AS surplus_rows, max(group_size) AS largest_group
FROM copies GROUP BY 1
"""

DEDUPE_KEEP_FIRST = f"""{_DUPLICATE_GROUPS_CTE}
SELECT * EXCLUDE (first_ref, group_size) REPLACE ({NAN_TO_NULL_SQL}) FROM copies WHERE source_ref = first_ref
"""

LINK_REPEAT_REPORTS = f"""
WITH RECURSIVE events AS MATERIALIZED (
    SELECT source_ref, {ACCIDENT_DATE_SQL} AS d, {MINUTE_OF_DAY_SQL} AS t, location_easting_osgr AS x, grid_northing AS y
    FROM accidents WHERE isfinite(x) AND isfinite(y) AND x > 0 AND y > 0),
links AS MATERIALIZED (
    SELECT a.source_ref AS one, b.source_ref AS other FROM events a JOIN events b USING (d)
    WHERE abs(a.t - b.t) <= 10 AND (a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y) <= 10000),
reached (source_ref, member) AS (
    SELECT source_ref, source_ref FROM accidents
    UNION SELECT source_ref, other FROM reached JOIN links ON one = member)
SELECT source_ref, min(member) AS group_ref, count(*) AS group_size FROM reached GROUP BY 1
"""
