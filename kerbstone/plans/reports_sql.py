"""DuckDB reference queries for the reports on raw accidents."""

from __future__ import annotations

from kerbstone.plans.shared_sql import (
    ACCIDENT_DATE_SQL,
    FIRST_RECORDS_SQL,
    IS_NIGHT_SQL,
    IS_WEEKEND_SQL,
    resolve_alias_sql,
    unmarked,
)

WEEKEND_NIGHT_SEVERITY = f"""
SELECT speed_limit, {IS_WEEKEND_SQL} AS isweekend, {IS_NIGHT_SQL} AS ismidnight, count(*) AS accidents,
       count(*) FILTER (accident_severity = 'Slight') AS slight,
       count(*) FILTER (accident_severity = 'Serious') AS serious,
       count(*) FILTER (accident_severity = 'Fatal') AS fatal,
       (serious + fatal) / count(*) AS severe_share, avg(number_of_casualties) AS mean_casualties
FROM accidents
WHERE speed_limit IS NOT NULL AND accident_severity IN ('Slight', 'Serious', 'Fatal')
GROUP BY 1, 2, 3
"""

WEEKLY_FORCE_TREND = f"""
WITH weeks AS MATERIALIZED (
    SELECT police_force, date_trunc('week', {ACCIDENT_DATE_SQL})::DATE AS week_start, count(*) AS n
    FROM accidents WHERE NOT contains(police_force, 'missing') AND week_start IS NOT NULL
    GROUP BY ALL)
SELECT police_force, w.week_start, week(w.week_start)::INT AS week_number, w.n AS accidents,
       (w.n - sum(if(w.week_start - e.week_start = 7, e.n, 0)))::BIGINT AS weekly_change,
       sum(e.n) / 4 AS four_week_mean
FROM weeks w JOIN weeks e USING (police_force)
WHERE w.week_start - e.week_start BETWEEN 0 AND 21 GROUP BY police_force, w.week_start, w.n
"""

FORCE_DISTRICT_ROLLUP = f"""
SELECT ['district', 'force', NULL, 'total'][grouping(f, d) + 1] AS level_name,
       coalesce(f, '(all)') AS police_force, coalesce(d, '(all)') AS district,
       count(*) AS accidents, count(*) FILTER (accident_severity = 'Fatal') AS fatal,
       coalesce(sum(number_of_casualties), 0)::BIGINT AS casualties,
       coalesce(sum(number_of_vehicles), 0)::BIGINT AS vehicles
FROM (SELECT *, coalesce({unmarked("police_force")}, '(none)') AS f,
             coalesce({resolve_alias_sql(unmarked("local_authority_district"))}, '(none)') AS d
      FROM ({FIRST_RECORDS_SQL}))
GROUP BY ROLLUP (f, d)
"""
