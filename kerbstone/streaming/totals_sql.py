"""DuckDB SQL for the expected streaming states and totals after all input is processed."""

from __future__ import annotations

from kerbstone.plans.dashboard_sql import report_ctes
from kerbstone.plans.shared_sql import ACCIDENT_DATE_SQL, LATEST_UPDATES_SQL, unmarked

_LABEL_COLUMNS = ("local_authority_district", "road_surface_conditions", "day_of_week")

STREAM_UPSERT_LATEST = f"""
SELECT accident_index, update_id, change_type = 'withdrawal' AS withdrawn, accident_severity,
       number_of_casualties, local_authority_district,
       (SELECT count(DISTINCT update_id) FROM accident_updates
        WHERE accident_index = latest.accident_index) AS messages
FROM ({LATEST_UPDATES_SQL}) latest
"""

STREAM_DAILY_COUNTS = f"""
SELECT received_at::DATE AS received_day, coalesce(police_force, '(none)') AS police_force,
       count(*) AS messages, count(*) FILTER (change_type = 'report') AS reports,
       count(*) FILTER (change_type = 'correction') AS corrections,
       count(*) FILTER (change_type = 'withdrawal') AS withdrawals,
       count(*) FILTER (change_type = 'report' AND received_at::DATE - {ACCIDENT_DATE_SQL} > 7) AS late_reports
FROM (SELECT DISTINCT * FROM accident_updates) GROUP BY 1, 2
"""

STREAM_DASHBOARD_TOTALS = f"""
WITH counted AS (FROM ({LATEST_UPDATES_SQL}) WHERE change_type <> 'withdrawal'),
{report_ctes("counted", *map(unmarked, _LABEL_COLUMNS))}
SELECT report, item, amount::BIGINT AS amount FROM reports
"""
