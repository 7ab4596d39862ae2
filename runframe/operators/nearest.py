"""Approximate nearest-neighbour search in 2D, using equi-joins on a grid pyramid.

Candidates are downsampled to one per grid cell. The cell width doubles at each level, and cells
are grouped into square tiles. Each query is searched at the finest level that has a candidate in
its surrounding tiles. More distant neighbours allow a coarser level, so each query is compared
with a bounded number of candidates regardless of their distribution, and the search radius is
unlimited.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, expr, struct

from runframe.operators.joins import join_details
from runframe.sinks.scratch import materialise

# The search runs once per subtile, a square 2**-_SUBTILE_BITS times as wide as the finest cell.
_SUBTILE_BITS = 2
_TILE_KEYS = ["level", "tile_x", "tile_y"]
_QUERY_TILE_KEYS = ["home_x", "home_y"]
_SUBTILE_KEYS = ["spot_x", "spot_y"]


def join_nearest(
    queries: DataFrame,
    candidates: DataFrame,
    rel_tol: float = 0.1,
    abs_tol: float = 0.002,
) -> DataFrame:
    """Add each query's approximate nearest candidate as the struct `nearest`, and its exact `distance`.

    Both inputs must have finite coordinates `x` and `y`. The distance is at most (1 + `rel_tol`)
    times the true minimum, plus `abs_tol`. The result is empty if there are no candidates.
    """
    if not 0 < rel_tol <= 1 or abs_tol <= 0:
        raise ValueError("relative must lie above 0 and up to 1, and absolute above 0")
    cell_width = abs_tol / 2
    subtile_width = cell_width / 2**_SUBTILE_BITS
    # At coarser levels the nearest candidate is at least half a tile away, and downsampling adds
    # an error of at most one cell diagonal.
    tile_bits = math.ceil(math.log2(2 * math.sqrt(2) / rel_tol))
    downsampled = materialise(
        candidates.groupBy(
            *(expr(f"floor({axis} / {cell_width}d) as cell_{axis}") for axis in "xy")
        )
        .agg(F.min(struct(*candidates.columns)).alias("nearest"))
        .withColumn("candidate", expr("shiftleft(cell_x, 32) + cell_y")),
        "thinned-candidates",
    )
    binned_queries = queries.selectExpr(
        "*",
        f"floor(x / {subtile_width}d) spot_x",
        f"floor(y / {subtile_width}d) spot_y",
    )
    subtiles = (
        binned_queries.select(*_SUBTILE_KEYS)
        .distinct()
        .selectExpr(
            "*",
            *(
                f"(spot_{axis} + 0.5d) * {subtile_width}d as query_{axis}"
                for axis in "xy"
            ),
            *(
                f"shiftright(spot_{axis}, {_SUBTILE_BITS + tile_bits}) as home_{axis}"
                for axis in "xy"
            ),
        )
    )
    max_level = _top_level(
        queries, downsampled.select("nearest.*"), cell_width * 2**tile_bits
    )
    pyramid = materialise(
        _build_tile_pyramid(downsampled, max_level, tile_bits), "candidate-pyramid"
    )
    nearby_tiles = _surrounding_tiles(
        subtiles.select(*_QUERY_TILE_KEYS).distinct(), pyramid, max_level
    )
    probes = _prune_tiles(
        subtiles.join(nearby_tiles, _QUERY_TILE_KEYS),
        rel_tol,
        math.sqrt(2) * cell_width,
    )
    matches = (
        probes.join(pyramid, _TILE_KEYS)
        .groupBy(*_SUBTILE_KEYS)
        .agg(
            expr(
                "min_by(candidate, pow(x - query_x, 2) + pow(y - query_y, 2)) as candidate"
            )
        )
        .join(downsampled, "candidate")
        .select(*_SUBTILE_KEYS, "nearest")
    )
    distance = expr("hypot(x - nearest.x, y - nearest.y) as distance")
    return join_details(binned_queries, matches, _SUBTILE_KEYS).select(
        *queries.columns, "nearest", distance
    )


def _top_level(queries: DataFrame, candidates: DataFrame, tile_width: float) -> int:
    """Return the first level whose tiles are wider than the bounding box of all points."""
    points = queries.select("x", "y").union(candidates.select("x", "y"))
    (extent,) = points.selectExpr(
        "greatest(max(x) - min(x), max(y) - min(y), 0d)"
    ).first()
    return math.ceil(math.log2(extent / tile_width + 1))


def _build_tile_pyramid(
    downsampled: DataFrame, max_level: int, tile_bits: int
) -> DataFrame:
    """Return one candidate per level and occupied cell, with the cell's tile coordinates."""
    cells = downsampled.selectExpr(
        "*", f"explode(sequence(0, {max_level})) as level"
    ).groupBy(
        "level",
        *(expr(f"shiftright(cell_{axis}, level) as cell_{axis}") for axis in "xy"),
    )
    return cells.agg(
        expr("min(struct(candidate, nearest.x, nearest.y)) as kept")
    ).selectExpr(
        "level",
        *(f"shiftright(cell_{axis}, {tile_bits}) as tile_{axis}" for axis in "xy"),
        "kept.*",
    )


def _surrounding_tiles(
    query_tiles: DataFrame, pyramid: DataFrame, max_level: int
) -> DataFrame:
    """For each finest-level query tile, list the tiles (at most 49) that may hold its nearest points."""

    def explode_neighbours(df: DataFrame, radius: int) -> DataFrame:
        for axis in "xy":
            centre = f"shiftright(home_{axis}, level)"
            tile_expr = f"explode(sequence({centre} - {radius}, {centre} + {radius})) as tile_{axis}"
            df = df.selectExpr("*", tile_expr)
        return df

    tiles = pyramid.groupBy(*_TILE_KEYS).agg(
        *(expr(f"min_by({axis}, candidate) as some_{axis}") for axis in "xy"),
        *(
            expr(f"{bound}({axis}) as {bound}_{axis}")
            for bound in ("min", "max")
            for axis in "xy"
        ),
    )
    all_levels = query_tiles.selectExpr(
        "*", f"explode(sequence(0, {max_level})) as level"
    )
    occupied_tiles = explode_neighbours(all_levels, 1).join(tiles, _TILE_KEYS)
    finest_levels = occupied_tiles.groupBy(*_QUERY_TILE_KEYS).agg(
        F.min("level").alias("level")
    )
    # A candidate in an adjacent tile is less than three tile widths away.
    nearby_tiles = explode_neighbours(finest_levels, 3).join(tiles, _TILE_KEYS)
    return nearby_tiles.groupBy(*_QUERY_TILE_KEYS).agg(
        collect_list(struct(*tiles.columns)).alias("tiles")
    )


def _prune_tiles(subtiles: DataFrame, rel_tol: float, slack: float) -> DataFrame:
    """Select the tiles to search for each subtile.

    Keep the tile with the closest known point and any that could improve on it beyond the tolerance.
    """
    point_distance = "hypot(tile.some_x - query_x, tile.some_y - query_y)"
    bbox_gaps = (
        f"greatest(tile.min_{axis} - query_{axis}, query_{axis} - tile.max_{axis}, 0d)"
        for axis in "xy"
    )
    may_be_closer = f"{1 + rel_tol}d * hypot({', '.join(bbox_gaps)}) + {slack}d < known"
    return (
        subtiles.selectExpr(
            "*", f"array_min(transform(tiles, tile -> {point_distance})) as known"
        )
        .selectExpr(
            "*",
            f"inline(filter(tiles, tile -> {point_distance} = known or {may_be_closer}))",
        )
        .select(*_SUBTILE_KEYS, "query_x", "query_y", *_TILE_KEYS)
    )
