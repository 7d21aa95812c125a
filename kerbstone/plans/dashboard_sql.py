"""DuckDB reference SQL for the dashboard jobs."""

from __future__ import annotations

from kerbstone.plans.features_sql import clamp_casualties_sql
from kerbstone.plans.shared_sql import (
    ACCIDENT_DATE_SQL,
    MINUTE_OF_DAY_SQL,
    parse_date_sql,
    decode_label_sql,
)


def report_ctes(
    fact_table: str, district_sql: str, surface_sql: str, weekday_sql: str
) -> str:
    """Return the CTEs that build ``reports``, given SQL expressions for the three label columns."""
    return f"""
    items AS MATERIALIZED (
        SELECT {district_sql} AS district, {surface_sql} AS surface, {weekday_sql} AS weekday,
               {MINUTE_OF_DAY_SQL} // 60 AS hour_no, month({parse_date_sql("accident_date::VARCHAR")}) AS month_no,
               coalesce(number_of_casualties, 0) AS casualties, accident_time
        FROM {fact_table}),
    totals (report, item, amount, sort_key) AS (
        SELECT 'district', district, count(*), -count(*) FROM items GROUP BY district
        UNION ALL SELECT 'hour', hour_no::VARCHAR, count(*), hour_no FROM items GROUP BY ALL
        UNION ALL SELECT 'month', month_no::VARCHAR, sum(casualties), month_no
                  FROM items GROUP BY ALL
        UNION ALL SELECT 'surface', surface, sum(casualties), 0 FROM items GROUP BY ALL
        UNION ALL SELECT 'weekday', weekday, count(accident_time), 0 FROM items GROUP BY ALL),
    reports AS (
        SELECT report, item, amount::DOUBLE AS amount,
               (row_number() OVER (PARTITION BY report ORDER BY sort_key, item))::INT AS place
        FROM totals WHERE item IS NOT NULL QUALIFY report <> 'district' OR place <= 10)"""


def coded_report_ctes(fact_table: str, lookup_table: str) -> str:
    columns = ("local_authority_district", "road_surface_conditions", "day_of_week")
    return report_ctes(
        fact_table, *(decode_label_sql(column, lookup_table) for column in columns)
    )


def _casualties_by_sql(group_expr: str, alias: str) -> str:
    return f"""
    SELECT {alias}, coalesce(sum(clamped), 0) AS casualties,
           coalesce(sum(number_of_casualties), 0)::BIGINT AS raw_casualties
    FROM (SELECT *, {group_expr} AS {alias}, {clamp_casualties_sql()} AS clamped FROM coded_accidents)
    WHERE {alias} IS NOT NULL GROUP BY {alias}"""


_ARCHIVE_REPORTS_CTE = f"WITH {coded_report_ctes('coded_accidents', 'code_labels')}"

DASHBOARD_REPORTS = f"{_ARCHIVE_REPORTS_CTE} FROM reports"

TOP_DISTRICTS = f"""{_ARCHIVE_REPORTS_CTE}
SELECT item AS district, amount::BIGINT AS accidents, place FROM reports WHERE report = 'district'
"""

ACCIDENTS_BY_HOUR = f"""{_ARCHIVE_REPORTS_CTE}
SELECT item::INT AS hour_no, amount::BIGINT AS accidents, amount / sum(amount) OVER () AS share
FROM reports WHERE report = 'hour'
"""

ACCIDENTS_BY_WEEKDAY = f"""{_ARCHIVE_REPORTS_CTE}
SELECT item AS day_of_week, amount::BIGINT AS accidents, place FROM reports WHERE report = 'weekday'
"""

CASUALTIES_BY_MONTH = _casualties_by_sql(f"month({ACCIDENT_DATE_SQL})::INT", "month_no")

CASUALTIES_BY_SURFACE = _casualties_by_sql(
    decode_label_sql("road_surface_conditions"), "surface"
)
