"""DuckDB reference query for the sparse feature export."""

from __future__ import annotations

from kerbstone.plans.preparation_sql import preparation_ctes
from kerbstone.plans.shared_sql import CODED_COLUMNS, ONE_HOT_COLUMNS, render_per_column

EXPORT_SPARSE_FEATURES = f"""
WITH {preparation_ctes("0")},
cells AS (
    SELECT source_ref, unnest(
        [junction, {render_per_column("'@_' || @", (*ONE_HOT_COLUMNS, *CODED_COLUMNS, "lsoa_of_accident_location"))}]) AS name
    FROM treated SEMI JOIN prepared USING (source_ref)),
dictionary AS (
    SELECT name, row_number() OVER (ORDER BY name) - 1 AS feature_no
    FROM cells WHERE name IS NOT NULL GROUP BY name)
SELECT source_ref, string_agg(feature_no, ' ' ORDER BY feature_no) AS feature_nos,
       string_agg(name, '|' ORDER BY feature_no) AS feature_names,
       (SELECT count(*) FROM dictionary) AS width
FROM cells JOIN dictionary USING (name) GROUP BY source_ref
"""
