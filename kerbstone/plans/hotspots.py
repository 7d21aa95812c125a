"""Grid-based detection of accident hotspots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbstone.functions.columns import sum_or_zero
from kerbstone.jobs import job
from kerbstone.operators.components import connected_components
from kerbstone.schema import CASUALTIES, COORDINATES, EASTING, NORTHING
from kerbstone.sources.tables import read_table
from kerbstone.workspace import checkpoint

CELL_SIZE_METRES = 1000
GRID_EXTENT_METRES = 10_000_000

# Cell IDs are in column-major order. The stride is padded by one so that the top cell of a column
# is not adjacent to the bottom cell of the next.
_GRID_STRIDE = GRID_EXTENT_METRES // CELL_SIZE_METRES + 1
_FORWARD_NEIGHBOUR_OFFSETS = (1, _GRID_STRIDE - 1, _GRID_STRIDE, _GRID_STRIDE + 1)


def find_dense_cells(accidents: DataFrame) -> DataFrame:
    """Return the grid cells with at least twice the mean accident count of non-empty cells."""
    in_bounds = " AND ".join(
        f"{name} > 0 AND {name} < {GRID_EXTENT_METRES}" for name in COORDINATES
    )
    cell_id_expr = f"floor({EASTING} / {CELL_SIZE_METRES}) * {_GRID_STRIDE} + floor({NORTHING} / {CELL_SIZE_METRES})"
    cells = checkpoint(
        accidents.where(in_bounds)
        .groupBy(F.expr(cell_id_expr).alias("node"))
        .agg(
            F.count("*").alias("accidents"), sum_or_zero(CASUALTIES).alias("casualties")
        )
    )
    ceil_twice_mean_expr = (
        "(2 * sum(accidents) + count(*) - 1) div greatest(count(*), 1)"
    )
    (threshold,) = cells.selectExpr(ceil_twice_mean_expr).first()
    return cells.where(F.col("accidents") >= F.lit(threshold))


@job
def accident_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of dense one-kilometre cells, regardless of district boundaries.

    Cells are adjacent if they share a side or a corner. Each hotspot is identified by its
    westernmost cell, with ties broken by taking the southernmost.
    """
    dense_cells = find_dense_cells(read_table(spark, data_dir, "accidents"))
    neighbour_ids = ", ".join(
        f"node + {offset}" for offset in _FORWARD_NEIGHBOUR_OFFSETS
    )
    edges = dense_cells.selectExpr(
        "node AS a", f"explode(array({neighbour_ids})) AS b"
    ).join(dense_cells.selectExpr("node AS b"), "b", "semi")
    return (
        dense_cells.join(connected_components(edges), "node", "left")
        .groupBy(F.coalesce("component", "node").alias("hotspot"))
        .agg(
            F.expr(f"int(min(node) div {_GRID_STRIDE}) AS cell_x"),
            F.expr(f"int(min(node) % {_GRID_STRIDE}) AS cell_y"),
            F.count("*").alias("cell_count"),
            F.sum("accidents").alias("accidents"),
            F.sum("casualties").alias("casualties"),
        )
        .drop("hotspot")
    )
