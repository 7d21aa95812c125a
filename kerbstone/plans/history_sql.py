"""DuckDB reference SQL for the history jobs."""

from __future__ import annotations

from kerbstone.plans.shared_sql import (
    ACCIDENT_DATE_SQL,
    FIRST_RECORDS_SQL,
    LATEST_UPDATES_SQL,
    NAN_TO_NULL_SQL,
    resolve_alias_sql,
    decode_label_sql,
)

_SNAPSHOT_CTES = f"""
    earlier AS ({FIRST_RECORDS_SQL}),
    latest AS ({LATEST_UPDATES_SQL}),
    later AS (
        SELECT * EXCLUDE (source_ref), NULL::BIGINT AS update_id
        FROM earlier ANTI JOIN latest USING (accident_index)
        UNION ALL BY NAME
        SELECT * EXCLUDE (received_at, change_type)
        FROM latest WHERE change_type <> 'withdrawal')"""

UPSERT_ACCIDENT_UPDATES = (
    f"WITH {_SNAPSHOT_CTES} SELECT * REPLACE ({NAN_TO_NULL_SQL}) FROM later"
)

REFRESH_DISTRICT_TOTALS = f"""
WITH {_SNAPSHOT_CTES},
both_states AS (
    SELECT *, false AS is_later FROM earlier
    UNION ALL BY NAME SELECT *, true AS is_later FROM later)
SELECT local_authority_district AS district,
       count(*) FILTER (NOT is_later) AS accidents_before,
       count(*) FILTER (is_later) AS accidents_after,
       coalesce(sum(number_of_casualties) FILTER (NOT is_later), 0)::BIGINT AS casualties_before,
       coalesce(sum(number_of_casualties) FILTER (is_later), 0)::BIGINT AS casualties_after
FROM both_states WHERE district IS NOT NULL GROUP BY district
"""

COMBINE_ARCHIVE_AND_CURRENT = f"""
WITH history (district, accident_date, casualties, archived) AS (
    SELECT {decode_label_sql("local_authority_district")}, accident_date, number_of_casualties, true
    FROM coded_accidents
    UNION ALL
    SELECT {resolve_alias_sql("local_authority_district")}, accident_date, number_of_casualties, false
    FROM accidents)
SELECT district, year({ACCIDENT_DATE_SQL})::INT AS calendar_year, count(*) FILTER (archived) AS archive_rows,
       count(*) FILTER (NOT archived) AS current_rows,
       coalesce(sum(casualties), 0)::BIGINT AS casualties
FROM history WHERE NOT contains(district, 'missing') AND calendar_year IS NOT NULL GROUP BY ALL
"""

LOAD_YEARLY_FILES = """
SELECT coalesce(accident_year, 0) AS accident_year, count(*) AS row_count,
       count(DISTINCT accident_index) AS distinct_keys,
       coalesce(sum(number_of_casualties), 0)::BIGINT AS casualties
FROM accidents GROUP BY 1
"""
