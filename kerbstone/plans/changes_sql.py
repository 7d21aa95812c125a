"""DuckDB reference SQL for the change-tracking jobs."""

from __future__ import annotations

from kerbstone.plans.cleaning_sql import cleaning_ctes
from kerbstone.plans.features_sql import (
    clamp_casualties_sql,
    replace_vehicle_outliers_sql,
)
from kerbstone.plans.preparation_sql import preparation_ctes
from kerbstone.plans.shared_sql import (
    AUTHORITY_COLUMNS,
    CATEGORICAL_COLUMNS,
    CODED_COLUMNS,
    LATEST_UPDATES_SQL,
    MEASURES,
    resolve_alias_sql,
    render_per_column,
    is_decimal_sql,
    union_per_column,
)

_ROAD_NUMBERS = ("first_road_number", "second_road_number")
_EXACT_MATCH_COLUMNS = (
    *CODED_COLUMNS,
    *"accident_index accident_date accident_time lsoa_of_accident_location week_number".split(),
    *"indicators isweekend ismidnight binned_date".split(),
)
_NULL_SAFE_EQUAL_TEMPLATE = "b.@ IS NOT DISTINCT FROM a.@"
_APPROX_EQUAL_TEMPLATE = f"{_NULL_SAFE_EQUAL_TEMPLATE} OR abs(b.@ - a.@) <= 0.000000001"
_COMPARISON_TEMPLATES = dict.fromkeys(
    _EXACT_MATCH_COLUMNS, _NULL_SAFE_EQUAL_TEMPLATE
) | dict.fromkeys((*MEASURES, *_ROAD_NUMBERS), _APPROX_EQUAL_TEMPLATE)
_CHANGED_COLUMNS_SQL = ", ".join(
    render_per_column(f"if({is_equal_sql}, NULL, '@')", [name])
    for name, is_equal_sql in sorted(_COMPARISON_TEMPLATES.items())
)
_PREPARED_WITH_LABELS_SQL = f"""{preparation_ctes("0")}
    SELECT p.* REPLACE ({render_per_column("t.@ AS @", CODED_COLUMNS)})
    FROM prepared p JOIN treated t USING (source_ref)"""

REBUILD_AFTER_CORRECTIONS = f"""
WITH latest AS ({LATEST_UPDATES_SQL}),
followed AS MATERIALIZED (
    SELECT source_ref, latest.* FROM accidents JOIN latest USING (accident_index)),
corrected AS MATERIALIZED (
    FROM accidents ANTI JOIN followed USING (source_ref)
    UNION ALL BY NAME
    SELECT * EXCLUDE (update_id, received_at, change_type)
    FROM followed WHERE change_type <> 'withdrawal'),
b AS (WITH {_PREPARED_WITH_LABELS_SQL}),
a AS (WITH accidents AS (FROM corrected), {_PREPARED_WITH_LABELS_SQL}),
compared AS (
    SELECT source_ref,
           CASE WHEN b.source_ref IS NULL THEN 'added' WHEN a.source_ref IS NULL THEN 'removed'
                ELSE 'changed' END AS change_kind,
           if(change_kind = 'changed', concat_ws('|', {_CHANGED_COLUMNS_SQL}), NULL) AS changed_columns
    FROM b FULL JOIN a USING (source_ref))
SELECT compared.*, update_id FROM compared LEFT JOIN followed USING (source_ref)
WHERE changed_columns IS DISTINCT FROM ''
"""


def _change_log_sql(
    new_values_sql: str, raw_value_sql: str, columns: tuple[str, ...]
) -> str:
    query_template = f"""
    SELECT source_ref, '@' AS column_name,
           CASE WHEN f.@ IS DISTINCT FROM c.@ THEN if('@' IN {AUTHORITY_COLUMNS}, 'aliased', 'outlier')
                WHEN c.@ IS DISTINCT FROM n.@ THEN 'filled'
                WHEN n.@ IS NULL THEN 'blanked' ELSE 'repaired' END AS change_kind,
           if(typeof(r.@) = 'DOUBLE', replace(r.@::VARCHAR, 'nan', 'NaN'), r.@::VARCHAR)
               AS old_value, {new_values_sql}
    FROM final f JOIN cleaned c USING (source_ref) JOIN usable n USING (source_ref)
         JOIN accidents r USING (source_ref)
    WHERE f.@ IS DISTINCT FROM {raw_value_sql}"""
    return union_per_column(query_template, columns)


_TEXT_VALUE_TEMPLATE = "f.@ AS new_text, NULL::DOUBLE AS new_number"
_NUMERIC_VALUE_TEMPLATE = "NULL::VARCHAR, f.@::DOUBLE"

VALUE_CHANGE_LOG = f"""
WITH {cleaning_ctes("0")},
final AS MATERIALIZED (
    SELECT * REPLACE (
        {replace_vehicle_outliers_sql("()")} AS number_of_vehicles,
        {clamp_casualties_sql("()")} AS number_of_casualties,
        {render_per_column(resolve_alias_sql("@") + " AS @", AUTHORITY_COLUMNS)})
    FROM cleaned)
{_change_log_sql(_TEXT_VALUE_TEMPLATE, "r.@", (*CATEGORICAL_COLUMNS, "accident_date", "accident_time"))}
UNION ALL {_change_log_sql(_NUMERIC_VALUE_TEMPLATE, "r.@", MEASURES)}
UNION ALL {_change_log_sql(_NUMERIC_VALUE_TEMPLATE, f"if({is_decimal_sql('r.@')}, r.@::DOUBLE, NULL)", _ROAD_NUMBERS)}
"""
