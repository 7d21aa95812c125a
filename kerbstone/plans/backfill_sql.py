"""DuckDB reference SQL for the yearly backfill job."""

from kerbstone.plans.population_sql import POPULATION_LISTING_CTES
from kerbstone.plans.preparation_sql import preparation_ctes
from kerbstone.plans.shared_sql import core_name_sql

BACKFILL_YEARLY_DATASETS = f"""
WITH {preparation_ctes("accident_year")}, {POPULATION_LISTING_CTES},
totals AS MATERIALIZED (
    SELECT 'accidents_' || p.scope AS dataset, t.local_authority_district AS district,
           p.local_authority_district AS district_code, count(*) AS accidents,
           coalesce(sum(p.number_of_casualties), 0) AS casualties
    FROM prepared p JOIN treated t USING (source_ref)
    WHERE t.local_authority_district IS NOT NULL GROUP BY ALL),
matches AS (
    SELECT district, first(population ORDER BY name <> district, page_id, pos) AS matched
    FROM (SELECT DISTINCT district FROM totals)
    JOIN listed ON name = district OR contains(district, {core_name_sql("name")})
    GROUP BY district),
populated AS (
    SELECT *, coalesce(matched, sum(matched::HUGEINT * accidents) OVER own
                                // sum(accidents) FILTER (matched IS NOT NULL) OVER own) AS people
    FROM totals LEFT JOIN matches USING (district) WINDOW own AS (PARTITION BY dataset))
SELECT dataset, district, district_code, accidents, casualties,
       (people - min(people) OVER own)
       / greatest(max(people) OVER own - min(people) OVER own, 1) AS population
FROM populated WINDOW own AS (PARTITION BY dataset)
"""
