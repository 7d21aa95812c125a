"""DuckDB SQL for the expected output of the record streaming jobs after all input is processed."""

from __future__ import annotations

from kerbstone.plans.cleaning_sql import HAS_EARLY_FIELDS, HAS_LATE_FIELDS, normalized
from kerbstone.plans.ingestion_sql import CSV_PARSING_CTES
from kerbstone.plans.places_sql import DISTRICT_SQL, CENSUS_ENTRY_CTES, NAME_MATCH_CTES
from kerbstone.plans.shared_sql import NEW_RECORDS_SQL, union_per_column

STREAM_CSV_INGEST = f"""
WITH {CSV_PARSING_CTES}
SELECT file_name, count(*) FILTER (kind = 'complete') AS stored_rows,
       count(*) FILTER (kind <> 'complete') AS quarantined_rows,
       count(DISTINCT fields[1]) FILTER (kind = 'complete' AND fields[1] <> '') AS distinct_keys
FROM lines WHERE kind NOT IN ('empty', 'header') GROUP BY file_name
"""

STREAM_CLEAN_UPDATES = f"""
SELECT * EXCLUDE (received_at, change_type) FROM ({normalized(f"({NEW_RECORDS_SQL})")})
WHERE {HAS_EARLY_FIELDS} AND {HAS_LATE_FIELDS}
"""

STREAM_ENRICH_POPULATION = f"""
WITH {CENSUS_ENTRY_CTES},
located AS MATERIALIZED (SELECT update_id, {DISTRICT_SQL} AS district FROM ({NEW_RECORDS_SQL})),
districts AS (SELECT DISTINCT district FROM located),
{NAME_MATCH_CTES}
SELECT update_id, district, coalesce(kind, 'none') AS match_kind, population
FROM located LEFT JOIN matches USING (district)
"""

STREAM_OUTLIER_ALERTS = union_per_column(
    f"""
    FROM (SELECT update_id, '@' AS column_name, accident_index, @ AS observed,
                 (SELECT avg(a.@) + 3 * stddev_samp(a.@) FROM accidents a) AS cutoff
          FROM ({NEW_RECORDS_SQL}))
    WHERE observed > cutoff
    """,
    ("number_of_vehicles", "number_of_casualties"),
)
