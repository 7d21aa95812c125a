"""DuckDB reference SQL for the hotspot job."""

ACCIDENT_HOTSPOTS = """
WITH RECURSIVE dense AS MATERIALIZED (
    SELECT floor(location_easting_osgr / 1000)::INT AS x, floor(grid_northing / 1000)::INT AS y,
           count(*) AS records, coalesce(sum(number_of_casualties), 0) AS hurt
    FROM accidents
    WHERE isfinite(location_easting_osgr) AND isfinite(grid_northing)
      AND location_easting_osgr > 0 AND location_easting_osgr < 1e7
      AND grid_northing > 0 AND grid_northing < 1e7
    GROUP BY x, y QUALIFY records * count(*) OVER () >= 2 * sum(records) OVER ()),
reached (from_x, from_y, x, y) AS (
    SELECT x, y, x, y FROM dense
    UNION
    SELECT from_x, from_y, d.x, d.y FROM reached r JOIN dense d
      ON d.x BETWEEN r.x - 1 AND r.x + 1 AND d.y BETWEEN r.y - 1 AND r.y + 1
    WHERE [from_x, from_y] < [d.x, d.y]),
corners AS (SELECT x, y, min([from_x, from_y]) AS corner FROM reached GROUP BY x, y)
SELECT corner[1] AS cell_x, corner[2] AS cell_y, count(*) AS cell_count,
       sum(records)::BIGINT AS accidents, sum(hurt)::BIGINT AS casualties
FROM dense JOIN corners USING (x, y) GROUP BY corner
"""
