"""Exact k-nearest-neighbour search on the globe, with no distance limit and no cross join.

Targets are indexed by a tree of grid cells that is subdivided only where they are dense. All
origins traverse it together, one equi-join per level. Each tracks a search radius (``reach``)
known to contain enough targets, and prunes the cells outside it. An origin is thus compared with a
few dozen candidates, regardless of local density. Targets that are equidistant to the metre are
ranked by their tie-break key, so dense clusters are also pruned by each cell's minimum key.

Search radii are chord lengths on the unit sphere, which preserve great-circle distance order.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    first,
    least,
    lit,
    nth_value,
    sequence,
    sin,
    struct,
    when,
)

from isotherm.functions.geo import (
    EARTH_RADIUS_KM,
    distance_km,
    unit_vector,
    round_to_metres,
)
from isotherm.operators.ordering import top_n_per_group
from isotherm.operators.partitioning import spread
from isotherm.operators.projection import with_columns_once
from isotherm.sources.workspace import materialize

POSITION = ["latitude", "longitude"]

# Level 0 has eight cells of 90 degrees. A cell with more than _LEAF_SIZE targets is split into
# a 4x4 grid, down to a seventh of a micrometre on the last level. The tree is built a few
# levels at a time, and only below the cells that still exceed _LEAF_SIZE.
_MAX_LEVEL = 23
_LEVELS_PER_PASS = 6
_LEAF_SIZE = 32

# Upper levels are broadcast, as they have too few cells to shuffle on. This limit is about 8 MB.
_MAX_BROADCAST_CELLS = 100_000

_ROOT_CELLS_SQL = """transform(
    sequence(0L, 7L), n -> named_struct('level', 0, 'row', n div 4, 'column', n % 4))"""

# Distances tie when they agree to the metre, so every search radius is padded by two metres.
_DISTANCE_TOLERANCE = 0.002 / EARTH_RADIUS_KM
_DIAMETER = 2.0
_ROUNDING_ERROR = 4e-15

_LOCATION_COLUMNS = [*POSITION, "x", "y", "z"]

# The minimum and maximum distance from x, y, z to the bounding box of a cell's targets.
_MIN_DISTANCE_SQL = """sqrt(
    pow(greatest(min_x - x, x - max_x, 0), 2)
    + pow(greatest(min_y - y, y - max_y, 0), 2)
    + pow(greatest(min_z - z, z - max_z, 0), 2))"""
_MAX_DISTANCE_SQL = """sqrt(
    pow(greatest(x - min_x, max_x - x), 2)
    + pow(greatest(y - min_y, max_y - y), 2)
    + pow(greatest(z - min_z, max_z - z), 2))"""


def with_position_key(points: DataFrame) -> DataFrame:
    """Add ``spot``, the position as a string, which is a simpler shuffle key than two doubles."""
    # Adding zero normalises -0.0 to 0.0.
    return points.withColumn("spot", expr("concat(latitude + 0d, ' ', longitude + 0d)"))


def nearest(
    origins: DataFrame, targets: DataFrame, k: int, tie_break: Sequence[str]
) -> DataFrame:
    """Find the ``k`` nearest targets of every distinct ``spot`` among the origins.

    Both inputs must have a valid ``latitude`` and ``longitude``. The result has ``spot``, a
    1-based rank in ``position``, ``distance_km``, and a struct ``target`` of the ``tie_break``
    columns, which order targets that are equidistant to the metre.
    """
    candidates = find_nearest_candidates(origins, targets, k, tie_break)
    return top_n_per_group(
        candidates, ["spot"], [round_to_metres(col("distance_km")), "target"], k
    )


def find_nearest_candidates(
    origins: DataFrame, targets: DataFrame, k: int, tie_break: Sequence[str]
) -> DataFrame:
    """Return the candidate ``spot, target, distance_km`` rows for ``nearest`` to rank."""
    # Co-located targets always tie on distance, so only the first k can appear in a result.
    indexed_targets = targets.withColumn("finest_cell", _cell(str(_MAX_LEVEL)))
    candidates = top_n_per_group(indexed_targets, ["finest_cell"], tie_break, k).select(
        *POSITION, struct(*tie_break).alias("target")
    )
    candidates = materialize(candidates, "targets")
    tree, cells_per_level = _build_tree(candidates)
    depth = max(cells_per_level, default=0)

    distinct_origins = spread(
        with_position_key(origins.select(*POSITION).distinct()), "spot"
    )
    frontier = _start_search(distinct_origins, tree, depth, k)
    for level in range(1, depth + 1):
        child_cells = tree.where(col("level") == level)
        can_broadcast = cells_per_level[level] <= _MAX_BROADCAST_CELLS
        frontier = _descend(
            frontier, broadcast(child_cells) if can_broadcast else child_cells, k
        )
        if level % _LEVELS_PER_PASS == 0:
            frontier = spread(materialize(frontier, "search"), "spot")

    leaves = tree.where((col("size") <= _LEAF_SIZE) | (col("level") == _MAX_LEVEL))
    leaf_targets = (
        _with_cells(candidates, 0, depth)
        .join(leaves, "cell", "semi")
        .select("cell", "target", *POSITION)
        .toDF("cell", "target", "target_latitude", "target_longitude")
    )
    distance = distance_km(
        *map(col, [*POSITION, "target_latitude", "target_longitude"])
    )
    return (
        with_columns_once(frontier.join(leaf_targets, "cell"), distance_km=distance)
        .where(2 * sin(col("distance_km") / (2 * EARTH_RADIUS_KM)) <= col("reach"))
        .select("spot", "target", "distance_km")
    )


def _cell(level: str) -> Column:
    """Return the grid cell that contains a row's position at the given level."""

    def grid_index(degrees: str, quadrants: int) -> str:
        per_quadrant = f"shiftleft(1L, 2 * ({level}))"
        return f"least(floor(({degrees}) / 90 * {per_quadrant}), {quadrants} * {per_quadrant} - 1)"

    row = grid_index("latitude + 90", 2)
    column = grid_index("longitude + 180", 4)
    return expr(f"named_struct('level', {level}, 'row', {row}, 'column', {column})")


def _with_cells(points: DataFrame, min_level: int, max_level: int) -> DataFrame:
    """Explode each point to one row per ``level`` in a range, with its ``cell`` and unit vector."""
    return (
        points.withColumns(unit_vector(col("latitude"), col("longitude")))
        .withColumn("level", explode(sequence(lit(min_level), lit(max_level))))
        .withColumn("cell", _cell("level"))
    )


def _build_tree(targets: DataFrame) -> tuple[DataFrame, dict[int, int]]:
    """Return the root cells and all children of oversized cells, plus the cell count per level."""
    batches, cells_per_level = [], {}
    for min_level in range(0, _MAX_LEVEL, _LEVELS_PER_PASS):
        max_level = min_level + _LEVELS_PER_PASS - 1
        batches.append(
            materialize(_compute_cell_stats(targets, min_level, max_level), "cell-tree")
        )
        level_stats = (
            batches[-1].groupBy("level").agg(count("*"), F.max("size")).collect()
        )
        cells_per_level |= {level: cell_count for level, cell_count, _ in level_stats}
        if not any(
            level == max_level and size > _LEAF_SIZE for level, _, size in level_stats
        ):
            break
        oversized_cells = batches[-1].where(
            (col("level") == max_level) & (col("size") > _LEAF_SIZE)
        )
        targets = targets.join(
            oversized_cells.select("cell"), _cell(str(max_level)) == col("cell"), "semi"
        )
    return reduce(DataFrame.unionByName, batches), cells_per_level


def _compute_cell_stats(
    targets: DataFrame, min_level: int, max_level: int
) -> DataFrame:
    """Return the ``size``, ``least_target`` and bounding box of each cell in a range of levels."""
    bounding_box = [
        expr(f"{bound}({axis}) AS {bound}_{axis}")
        for bound in ("min", "max")
        for axis in "xyz"
    ]
    parent = when(col("level") > 0, _cell("level - 1"))
    return (
        _with_cells(targets, min_level, max_level)
        .groupBy("level", "cell", parent.alias("parent"))
        .agg(
            count("*").alias("size"),
            F.min("target").alias("least_target"),
            *bounding_box,
        )
        .withColumn("parent_size", F.sum("size").over(Window.partitionBy("parent")))
        .where((col("level") == 0) | (col("parent_size") > _LEAF_SIZE))
        .drop("parent_size")
    )


def _start_search(origins: DataFrame, tree: DataFrame, depth: int, k: int) -> DataFrame:
    """Join each origin to the root cells within its search radius.

    The initial radius covers the smallest cell that contains the origin and at least ``k`` targets.
    """
    eligible_cells = tree.where(col("size") >= k)
    enclosing_cells = _with_cells(origins, 0, depth).join(
        eligible_cells, "cell", "left"
    )
    radius = (
        coalesce(F.min(expr(_MAX_DISTANCE_SQL)), lit(_DIAMETER)) + _DISTANCE_TOLERANCE
    )
    return (
        enclosing_cells.groupBy("spot")
        .agg(
            *(first(name).alias(name) for name in _LOCATION_COLUMNS),
            radius.alias("reach"),
        )
        .withColumn("cell", explode(expr(_ROOT_CELLS_SQL)))
        .join(broadcast(tree.where(col("level") == 0)), "cell")
        .withColumns(
            {
                "known": col("size"),
                "near": expr(_MIN_DISTANCE_SQL),
                "far": expr(_MAX_DISTANCE_SQL),
            }
        )
        .where(col("near") <= col("reach"))
        .withColumnRenamed("least_target", "leader")
        .select(
            "spot",
            *_LOCATION_COLUMNS,
            "reach",
            "cell",
            "known",
            "leader",
            "near",
            "far",
        )
    )


def _descend(frontier: DataFrame, child_cells: DataFrame, k: int) -> DataFrame:
    """Expand each origin's non-leaf cells into their children, then tighten its search radius.

    A cell is also pruned if the minimum targets (``leader``) of ``k`` other cells are guaranteed
    to rank before its own.
    """
    within_radius = col("near") <= col("reach")
    upper_bound_window = Window.partitionBy("spot").orderBy("at_worst")
    full_window = upper_bound_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    radius_bound = when(
        F.sum("known").over(upper_bound_window) >= k,
        F.max("far").over(upper_bound_window) + _DISTANCE_TOLERANCE,
    )
    return (
        frontier.withColumnRenamed("cell", "parent")
        .join(child_cells, "parent", "left")
        .selectExpr(
            "spot",
            *_LOCATION_COLUMNS,
            "reach",
            "coalesce(cell, parent) AS cell",
            "coalesce(size, known) AS known",
            "coalesce(least_target, leader) AS leader",
            f"if(cell IS NULL, near, {_MIN_DISTANCE_SQL}) AS near",
            f"if(cell IS NULL, far, {_MAX_DISTANCE_SQL}) AS far",
        )
        .where(within_radius)
        .withColumn("at_worst", _rank(col("far") + _ROUNDING_ERROR))
        .withColumn("sufficient", radius_bound)
        .withColumns(
            {
                "reach": least("reach", F.min("sufficient").over(full_window)),
                "bar": nth_value("at_worst", k).over(full_window),
            }
        )
        .where(within_radius)
        .where(
            col("bar").isNull() | (_rank(col("near") - _ROUNDING_ERROR) <= col("bar"))
        )
        .drop("at_worst", "sufficient", "bar")
    )


def _rank(chord_length: Column) -> Column:
    """Return the sort key that a cell's ``leader`` would have at the given chord distance."""
    distance = 2 * EARTH_RADIUS_KM * asin(least(chord_length / _DIAMETER, lit(1.0)))
    return struct(round_to_metres(distance).alias("metres"), "leader")
