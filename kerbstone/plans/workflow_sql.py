"""DuckDB reference queries for the end-to-end pipeline."""

from __future__ import annotations

from kerbstone.plans.dashboard_sql import coded_report_ctes
from kerbstone.plans.ingestion_sql import INGESTION_CTES
from kerbstone.plans.population_sql import enrichment_ctes
from kerbstone.plans.preparation_sql import preparation_ctes
from kerbstone.plans.shared_sql import CODED_COLUMNS, union_per_column

_CODE_LOOKUP_TEMPLATE = (
    "SELECT DISTINCT '@', e.@, t.@ FROM encoded e JOIN treated t USING (source_ref)"
)

PIPELINE_CTES = f"""
    {preparation_ctes("0")},
    lookup (column_name, code, label) AS MATERIALIZED ({union_per_column(_CODE_LOOKUP_TEMPLATE, CODED_COLUMNS)}),
    {enrichment_ctes("prepared", "lookup")},
    {coded_report_ctes("enriched", "lookup")}"""

_RESULT_SQL = """
FROM reports
UNION ALL
SELECT 'population', item, (SELECT max(population) FROM enriched WHERE district = item), place
FROM reports WHERE report = 'district'
"""

RUN_ALL_STAGES = f"WITH {PIPELINE_CTES} {_RESULT_SQL}"

CSV_TO_DASHBOARD = f"""
WITH {INGESTION_CTES},
accidents AS (SELECT line_id AS source_ref, * EXCLUDE (line_id, file_name) FROM accepted),
{PIPELINE_CTES} {_RESULT_SQL}
"""
