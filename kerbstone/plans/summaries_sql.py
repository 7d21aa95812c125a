"""DuckDB reference queries for the summary statistics jobs."""

from __future__ import annotations

from kerbstone.plans.shared_sql import (
    CATEGORICAL_COLUMNS,
    MEASURES,
    render_per_column,
    union_per_column,
)

_FINITE_VALUES_TEMPLATE = """SELECT source_ref, local_authority_district AS district, '@' AS column_name,
                    @::DOUBLE AS v FROM accidents WHERE isfinite(v)"""
_FINITE_VALUES_CTE = (
    f"WITH finite AS ({union_per_column(_FINITE_VALUES_TEMPLATE, MEASURES)})"
)

_IQR_FENCES_SQL = """
    SELECT *, quantile_cont(v, 0.25) OVER same AS q1, quantile_cont(v, 0.75) OVER same AS q3,
           q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
    FROM finite"""

NUMERIC_SUMMARY = f"""{_FINITE_VALUES_CTE}
SELECT column_name, count(v) AS value_count, avg(v) AS mean, stddev_samp(v) AS deviation,
       min(v) AS lowest, {render_per_column("quantile_cont(v, 0.@) AS p@", ("10", "25", "50", "75", "90"))},
       max(v) AS highest
FROM (SELECT unnest({list(MEASURES)}) AS column_name) LEFT JOIN finite USING (column_name)
GROUP BY column_name
"""

CATEGORY_FREQUENCIES = union_per_column(
    """
    SELECT '@' AS column_name, @ AS label, count(*) AS row_count,
           count(*) / sum(count(*)) OVER () AS share,
           row_number() OVER (ORDER BY count(*) DESC, @) AS place
    FROM accidents WHERE @ IS NOT NULL GROUP BY @
    """,
    CATEGORICAL_COLUMNS,
)

IQR_OUTLIERS = f"""{_FINITE_VALUES_CTE}
SELECT source_ref, column_name, v::INT AS observed, if(v < lower_fence, 'low', 'high') AS side,
       if(v < lower_fence, lower_fence, upper_fence) AS fence
FROM ({_IQR_FENCES_SQL} WHERE column_name LIKE 'number_of%' WINDOW same AS (PARTITION BY column_name))
WHERE v NOT BETWEEN lower_fence AND upper_fence
"""

IQR_FENCES_BY_DISTRICT = f"""{_FINITE_VALUES_CTE}
SELECT district, column_name, count(*) AS value_count, q1, q3, lower_fence, upper_fence,
       count(*) FILTER (v < lower_fence) AS low_outliers,
       count(*) FILTER (v > upper_fence) AS high_outliers
FROM ({_IQR_FENCES_SQL} WINDOW same AS (PARTITION BY district, column_name))
WHERE district IS NOT NULL AND column_name <> 'speed_limit' GROUP BY ALL
"""

REPEATED_SIGMA_CLIPPING = """
WITH RECURSIVE counts AS MATERIALIZED (
    SELECT police_force, number_of_vehicles AS v FROM accidents
    WHERE police_force IS NOT NULL AND v IS NOT NULL),
passes (police_force, pass, kept, highest, mean, cutoff) AS (
    SELECT police_force, 0, count(*), max(v), avg(v), avg(v) + 3 * stddev_samp(v)
    FROM counts GROUP BY police_force
    UNION ALL
    SELECT police_force, pass + 1, count(*), max(v), avg(v), avg(v) + 3 * stddev_samp(v)
    FROM passes JOIN counts USING (police_force)
    WHERE highest > cutoff AND v <= cutoff GROUP BY police_force, pass)
SELECT police_force, pass AS rounds, kept, max(kept) OVER same - kept AS removed, mean, cutoff
FROM passes WINDOW same AS (PARTITION BY police_force) QUALIFY pass = max(pass) OVER same
"""
