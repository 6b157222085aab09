"""Square grids that provide join and partition keys for spatial operations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    conv,
    explode,
    floor,
    lit,
    log2,
    pmod,
    rint,
    sequence,
)

_Z_ORDER_BITS = 30


def cell_index(coord: Column, cell_size: Column | float) -> Column:
    """Return the index of the grid column or row that contains a coordinate."""
    return floor(coord / cell_size)


def cell_index_range(low: Column, high: Column, cell_size: Column | float) -> Column:
    """Return the indices of the grid columns or rows that a coordinate range intersects."""
    return sequence(cell_index(low, cell_size), cell_index(high, cell_size))


def with_cell(points_df: DataFrame, cell_size: Column | float) -> DataFrame:
    """Add cell_x and cell_y columns for the grid cell that contains each point (x, y)."""
    return points_df.withColumns(
        {f"cell_{axis}": cell_index(col(axis), cell_size) for axis in "xy"}
    )


def explode_covered_cells(
    df: DataFrame,
    x_min: Column,
    y_min: Column,
    x_max: Column,
    y_max: Column,
    cell_size: Column | float,
) -> DataFrame:
    """Explode each row into one row per cell (cell_x, cell_y) that its bounding box intersects."""
    exploded_df = df.withColumn(
        "cell_x", explode(cell_index_range(x_min, x_max, cell_size))
    )
    return exploded_df.withColumn(
        "cell_y", explode(cell_index_range(y_min, y_max, cell_size))
    )


def explode_child_cells(df: DataFrame, divisions: int) -> DataFrame:
    """Explode each row into one row per child of its cell (cell_x, cell_y) on a grid ``divisions`` times finer."""
    for name in ("cell_x", "cell_y"):
        first_child = col(name) * divisions
        df = df.withColumn(
            name, explode(sequence(first_child, first_child + (divisions - 1)))
        )
    return df


def nearest_cell_size(length: Column) -> Column:
    """Round to the nearest power of 16, so features of all sizes share a few grids with exact cell boundaries."""
    return F.pow(lit(16.0), rint(coalesce(log2(length), lit(0.0)) / 4))


def z_order(x: Column, y: Column, cell_size: float) -> Column:
    """Return a Z-order (Morton) sort key, which clusters nearby points by interleaving their cell index bits."""

    def spread_bits(coord: Column) -> Column:
        # Parsing the binary digits as base 4 inserts a zero bit between adjacent bits.
        return conv(
            F.bin(pmod(cell_index(coord, cell_size), lit(1 << _Z_ORDER_BITS))), 4, 10
        ).cast("bigint")

    return spread_bits(x) * 2 + spread_bits(y)
