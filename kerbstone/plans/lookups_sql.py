"""DuckDB reference queries for the lookup jobs."""

from __future__ import annotations

from kerbstone.plans.shared_sql import (
    AUTHORITY_COLUMNS,
    CODED_COLUMNS,
    NEW_RECORDS_SQL,
    resolve_alias_sql,
    render_per_column,
    decode_label_sql,
    union_per_column,
    unmarked,
)

_STANDARDIZED_COLUMNS_SQL = ", ".join(
    f"{resolve_alias_sql(unmarked(name)) if name in AUTHORITY_COLUMNS else unmarked(name)} AS {name}"
    for name in CODED_COLUMNS
)
_RAW_LABELS_SQL = union_per_column(
    """SELECT '@' AS column_name, @ AS label, accident_year FROM accidents
       WHERE NOT contains(@, 'missing')""",
    CODED_COLUMNS,
)
_CURRENT_LABELS_CTES = f"""
    standard AS MATERIALIZED (SELECT {_STANDARDIZED_COLUMNS_SQL} FROM accidents),
    current_labels (column_name, label) AS (
        {union_per_column("SELECT DISTINCT '@', @ FROM standard WHERE @ IS NOT NULL", CODED_COLUMNS)})"""

BUILD_LOOKUPS = f"""
SELECT column_name, label,
       (row_number() OVER (PARTITION BY column_name ORDER BY label) - 1)::INT AS code,
       count(*) AS row_count
FROM ({_RAW_LABELS_SQL}) GROUP BY column_name, label
"""

LABEL_ENCODE = f"""
SELECT source_ref,
       {render_per_column("if(@ IS NULL, NULL, dense_rank() OVER (ORDER BY @) - 1)::INT AS @", CODED_COLUMNS)}
FROM (SELECT source_ref, {render_per_column(unmarked("@") + " AS @", CODED_COLUMNS)} FROM accidents)
"""

DECODE_LABELS = f"""
FROM (SELECT archive_ref, accident_index, {render_per_column(decode_label_sql("@") + " AS @", CODED_COLUMNS)}
      FROM coded_accidents)
WHERE {render_per_column("@ IS NOT NULL", CODED_COLUMNS, " AND ")}
"""

MASTER_LOOKUP = f"""
SELECT code AS index, {render_per_column("if(column_name = '@', nullif(label, ''), NULL) AS @", CODED_COLUMNS)}
FROM code_labels WHERE column_name IN {CODED_COLUMNS}
"""

EXTEND_LOOKUPS = f"""
WITH {_CURRENT_LABELS_CTES},
additions AS (FROM current_labels EXCEPT SELECT column_name, label FROM code_labels)
SELECT column_name, code, label, false AS is_new FROM code_labels
UNION ALL
SELECT column_name,
       (SELECT coalesce(max(code), -1) FROM code_labels WHERE column_name = a.column_name)
           + row_number() OVER (PARTITION BY column_name ORDER BY label),
       label, true
FROM additions a
"""

_RECODE_TEMPLATE = (
    "(SELECT min(new_code) FROM recoding WHERE column_name = '@' AND code = @) AS @"
)

RECODE_ARCHIVE = f"""
WITH {_CURRENT_LABELS_CTES},
shared AS (
    SELECT *, (row_number() OVER (PARTITION BY column_name ORDER BY label) - 1)::INT AS new_code
    FROM (FROM current_labels UNION SELECT column_name, label FROM code_labels)),
recoding AS MATERIALIZED (FROM code_labels JOIN shared USING (column_name, label))
SELECT archive_ref, {render_per_column(_RECODE_TEMPLATE, CODED_COLUMNS)} FROM coded_accidents
"""

_SAVED_CODE_TEMPLATE = (
    "(SELECT min(code) FROM code_labels WHERE column_name = '@' AND label = @) AS @"
)
_SAVED_SCALE_TEMPLATE = """(@::DOUBLE - (SELECT min(a.@) FROM accidents a))
    / (SELECT coalesce(nullif(max(a.@)::DOUBLE - min(a.@), 0), 1) FROM accidents a) AS @"""

ENCODE_UPDATES_FROM_SAVED_STATE = f"""
WITH labelled AS MATERIALIZED (SELECT * REPLACE ({_STANDARDIZED_COLUMNS_SQL}) FROM ({NEW_RECORDS_SQL})),
encoded AS (
    SELECT update_id, {render_per_column(_SAVED_CODE_TEMPLATE, CODED_COLUMNS)},
           {render_per_column(_SAVED_SCALE_TEMPLATE, ("number_of_vehicles", "speed_limit"))}
    FROM labelled)
SELECT e.*, {render_per_column("(e.@ IS NULL AND l.@ IS NOT NULL)::INT", CODED_COLUMNS, " + ")} AS unseen_labels
FROM encoded e JOIN labelled l USING (update_id)
"""

_CODE_USAGE_TEMPLATE = (
    "SELECT '@', @, count(*) FROM coded_accidents WHERE @ IS NOT NULL GROUP BY @"
)

ORPHAN_CODES = f"""
WITH used (column_name, code, row_count) AS ({union_per_column(_CODE_USAGE_TEMPLATE, CODED_COLUMNS)})
SELECT column_name, code, 'unknown' AS finding, NULL::VARCHAR AS label, row_count
FROM used ANTI JOIN code_labels USING (column_name, code)
UNION ALL
SELECT column_name, code, 'unused', label, 0
FROM code_labels ANTI JOIN used USING (column_name, code) WHERE column_name IN {CODED_COLUMNS}
"""

LABEL_DRIFT_BY_YEAR = f"""
WITH labels AS MATERIALIZED (
    SELECT column_name, accident_year::BIGINT AS y, label,
           count(*) / sum(count(*)) OVER (PARTITION BY column_name, y) AS share,
           row_number() OVER (PARTITION BY column_name, y ORDER BY label) AS code
    FROM ({_RAW_LABELS_SQL}) WHERE y IS NOT NULL GROUP BY column_name, y, label)
SELECT column_name, y::INT AS accident_year,
       count(*) FILTER (earlier.code IS NULL) AS new_labels,
       count(*) FILTER (later.code IS NULL) AS lost_labels,
       count(*) FILTER (later.code <> earlier.code) AS shifted_codes,
       sum(abs(coalesce(later.share, 0) - coalesce(earlier.share, 0))) / 2 AS distance
FROM labels later
FULL JOIN (SELECT * REPLACE (y + 1 AS y) FROM labels) earlier USING (column_name, y, label)
GROUP BY column_name, y HAVING count(later.code) > 0 AND count(earlier.code) > 0
"""
