"""Exact geospatial neighbour searches that scale near-linearly even on densely clustered points.

Inputs have a unique ``name`` and a ``point`` (see :mod:`tallyloom.functions.geo`). Coincident points are
processed once, and the grid is refined adaptively in dense regions, so no cell ever needs a pairwise
self-join.
"""

import functools
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.functions import geo
from tallyloom.functions.numbers import sum_or_zero
from tallyloom.operators.graph import label_components
from tallyloom.operators.joins import Lookup, join_lookup
from tallyloom.operators.keyed import top_n_per_key
from tallyloom.workspace import (
    materialize,
    materialize_and_measure,
    get_default_partition_count,
)

# Grid cells at level n are cubes with a side of 2**n metres. All distances within a finest-level cell round to 0 m.
_FINEST_LEVEL = -2
# Cells with at most this many points are compared by brute force instead of being subdivided.
_SMALL_POINT_COUNT = 32
# Number of times a cell's side length is halved per subdivision.
_LEVELS_PER_STEP = 2
_TOLERANCE_M = 1e-6
# Sorting by numeric columns is several times faster than sorting by a struct of them.
_POSITION_COLUMNS = [f"point.{axis}" for axis in geo.AXES]


def _chord_to_rounded_metres(chord: Column) -> Column:
    return F.floor(geo.chord_to_arc(chord) + 0.5).cast("int")


def _with_finest_cell(points: DataFrame) -> DataFrame:
    """Add ``spot``, the point's finest-level grid cell. Query points in the same cell share one search."""
    return points.withColumn("spot", geo.cell(F.col("point"), 2.0**_FINEST_LEVEL))


def _make_grid_cell(level: Column | int, cell_coords: Column) -> Column:
    return F.struct(F.lit(level).alias("level"), cell_coords.alias("cube"))


def _containing_grid_cell(level: Column | int) -> Column:
    return _make_grid_cell(level, geo.cell(F.col("point"), F.pow(2.0, level)))


def _point_bounding_box(point: Column) -> Column:
    return F.struct(point.alias("low"), point.alias("high"))


def _search_radius_for(chord: Column) -> Column:
    """Return the search radius that covers every point no farther than ``chord`` after rounding to whole metres."""
    return geo.arc_to_chord_column(_chord_to_rounded_metres(chord) + 0.5) + _TOLERANCE_M


def _with_initial_radius(
    query_cells: DataFrame, targets: DataFrame, k: int, max_radius: float
) -> DataFrame:
    """Add a search radius (``reach``) covering ``k`` targets adjacent to each cell in Z-order, or else ``max_radius``.

    Any ``k`` targets give a valid upper bound. The Z-order curve only helps keep that bound tight.
    """
    combined = query_cells.withColumn("point", F.col("box.low")).unionByName(
        targets.select("point"), allowMissingColumns=True
    )
    combined = combined.withColumn("place", geo.z_order_key(F.col("point")))
    combined = combined.repartitionByRange(
        get_default_partition_count(query_cells.sparkSession),
        "place",
        *_POSITION_COLUMNS,
    )
    is_query = F.isnotnull("spot")
    partition_window = Window.partitionBy("stretch")
    neighbour_window = partition_window.orderBy(is_query, "place").rowsBetween(
        -k, k + 1
    )
    ffill_window = partition_window.orderBy("place", is_query).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    distances = F.sort_array(
        F.transform(
            "beside",
            lambda target: geo.max_box_distance(
                F.col("box"), _point_bounding_box(target)
            ),
        )
    )
    kth_radius = F.when(
        F.size("beside") >= k, _search_radius_for(F.get(distances, k - 1))
    )
    return (
        combined.withColumn("stretch", F.spark_partition_id())
        .withColumn(
            "beside",
            F.collect_list(F.when(~is_query, F.col("point"))).over(neighbour_window),
        )
        .withColumn(
            "beside",
            F.last(F.when(~is_query, F.col("beside")), ignorenulls=True).over(
                ffill_window
            ),
        )
        .filter(is_query)
        .select("spot", "box", F.least(F.lit(max_radius), kth_radius).alias("reach"))
    )


def _shrink_search_radius(cell_pairs: DataFrame, k: int) -> DataFrame:
    """Tighten each query cell's ``reach`` to a radius guaranteed to hold ``k`` targets, and prune cells outside it.

    Target cells that are already out of range are filtered first, so they are not shuffled.
    """
    max_distance = geo.max_box_distance(F.col("box"), F.col("patch_box"))
    query_window = Window.partitionBy("spot")
    guaranteed_count = F.sum("held").over(query_window.orderBy(max_distance))
    within_radius = geo.min_box_distance(F.col("box"), F.col("patch_box")) <= F.col(
        "reach"
    )
    return (
        cell_pairs.filter(within_radius)
        .withColumn(
            "reach",
            F.least(
                "reach", F.when(guaranteed_count >= k, _search_radius_for(max_distance))
            ),
        )
        .withColumn("reach", F.min("reach").over(query_window))
        .filter(within_radius)
    )


def candidates(
    queries: DataFrame, targets: DataFrame, k: int, within_m: float = math.inf
) -> DataFrame:
    """Return candidate targets (``neighbour``, ``there``) per query cell (``spot``), including each query's ``k`` nearest.

    The search runs coarse to fine, starting from a radius bounded by a few nearby targets. Each query cell is paired
    with the target cells (``patch``) within its radius, and their counts and bounding boxes tighten that radius. Dense
    cells still in range are subdivided for the next iteration; a query cell with none left is finished. Individual
    targets are joined only at the end, once the dense cells hold no more than a few per initial cell pair. A distant
    cluster therefore costs a query only a few bounding-box comparisons.
    """
    max_radius = geo.arc_to_chord(within_m + 0.5) + _TOLERANCE_M
    top_level = math.ceil(math.log2(2 * (max_radius + 1)))
    query_cells = (
        _with_finest_cell(queries)
        .groupBy("spot")
        .agg(geo.bounding_box(F.col("point")).alias("box"))
    )
    query_cells = materialize(_with_initial_radius(query_cells, targets, k, max_radius))
    nearby_cells = query_cells.withColumn(
        "cube",
        F.explode(
            geo.neighbour_cells(F.col("box.low"), max_radius + 1, 2.0**top_level)
        ),
    )
    frontier = nearby_cells.select(
        "spot",
        "box",
        "reach",
        _make_grid_cell(top_level, F.col("cube")).alias("parent"),
    )
    indexed_targets = targets.select(
        "name",
        "point",
        _containing_grid_cell(top_level).alias("parent"),
        _containing_grid_cell(top_level - 1).alias("patch"),
    )

    is_dense = (F.col("held") > _SMALL_POINT_COUNT) & (
        F.col("patch.level") > _FINEST_LEVEL
    )
    extent = F.greatest(
        *(
            F.col(f"patch_box.high.{axis}") - F.col(f"patch_box.low.{axis}")
            for axis in geo.AXES
        )
    )
    next_level = F.greatest(
        F.ceil(F.log2(extent)) - _LEVELS_PER_STEP, F.lit(_FINEST_LEVEL)
    ).cast("int")
    cost_metrics = F.struct(F.count("*"), sum_or_zero(F.when(is_dense, F.col("held"))))
    carried_pairs = []
    finished_pairs = []
    leaf_targets = []
    comparison_budget = 0
    while True:
        cell_aggs = F.count("*").alias("held"), geo.bounding_box(F.col("point")).alias(
            "patch_box"
        )
        target_cells = Lookup.of(
            indexed_targets.groupBy("parent", "patch").agg(*cell_aggs)
        )
        cell_pairs = functools.reduce(
            DataFrame.unionByName,
            carried_pairs,
            join_lookup(frontier, target_cells, ["parent"]),
        )
        cell_pairs = _shrink_search_radius(cell_pairs, k).withColumn(
            "goes_on", F.some(is_dense).over(Window.partitionBy("spot"))
        )
        cell_pairs, (pair_count, dense_target_count) = materialize_and_measure(
            cell_pairs, cost_metrics
        )
        indexed_targets = join_lookup(
            indexed_targets, target_cells, ["parent", "patch"]
        )
        comparison_budget = comparison_budget or _SMALL_POINT_COUNT * pair_count
        if dense_target_count <= comparison_budget:
            break
        indexed_targets = materialize(indexed_targets)
        carried_pairs = [
            cell_pairs.filter(F.col("goes_on") & ~is_dense).drop("goes_on")
        ]
        finished_pairs.append(cell_pairs.filter("NOT goes_on"))
        leaf_targets.append(indexed_targets.filter(~is_dense))
        frontier = cell_pairs.filter(is_dense).selectExpr(
            "spot", "box", "reach", "patch AS parent"
        )
        child_cell_cols = F.col("patch").alias("parent"), _containing_grid_cell(
            next_level
        ).alias("patch")
        indexed_targets = indexed_targets.filter(is_dense).select(
            "name", "point", *child_cell_cols
        )

    indexed_targets = functools.reduce(
        DataFrame.unionByName, leaf_targets, indexed_targets
    )
    # If a query cell itself holds k targets, they are all 0 m away, so only names up to the k-th can win the tie-break.
    name_cutoffs = top_n_per_key(
        _with_finest_cell(targets), ["spot"], ["name"], k
    ).filter(F.col("rank") == k)
    return (
        functools.reduce(DataFrame.unionByName, finished_pairs, cell_pairs)
        .select("spot", "box", "reach", "patch")
        .join(name_cutoffs.selectExpr("spot", "name AS last_name"), "spot", "left")
        .transform(
            join_lookup,
            indexed_targets.selectExpr("patch", "name AS neighbour", "point AS there"),
            ["patch"],
        )
        .filter(
            F.col("last_name").isNull() | (F.col("neighbour") <= F.col("last_name"))
        )
        .filter(
            geo.min_box_distance(F.col("box"), _point_bounding_box(F.col("there")))
            <= F.col("reach")
        )
        .select("spot", "neighbour", "there")
    )


def nearest(
    queries: DataFrame, targets: DataFrame, k: int, within_m: float = math.inf
) -> DataFrame:
    """Find each query's ``k`` nearest targets with a different name: ``name``, ``rank``, ``neighbour``, ``distance_m``.

    Distances are rounded to whole metres before they are compared, and ties are broken by ascending name.
    """
    # Fetch one extra neighbour, because a query point may match itself.
    search_k = k + 1
    targets = materialize(
        top_n_per_key(
            targets.select("name", "point"), _POSITION_COLUMNS, ["name"], search_k
        ).drop("rank")
    )
    locations = materialize(queries.select("point").distinct())
    distances = join_lookup(
        _with_finest_cell(locations),
        candidates(locations, targets, search_k, within_m),
        ["spot"],
    ).select(
        "point",
        "neighbour",
        _chord_to_rounded_metres(
            geo.chord_distance(F.col("point"), F.col("there"))
        ).alias("distance_m"),
    )
    neighbour_lists = (
        top_n_per_key(
            distances.filter(F.col("distance_m") <= within_m),
            _POSITION_COLUMNS,
            ["distance_m", "neighbour"],
            search_k,
        )
        .groupBy("point")
        .agg(
            F.sort_array(F.collect_list(F.struct("distance_m", "neighbour"))).alias(
                "shortlist"
            )
        )
    )
    other_neighbours = F.slice(
        F.filter("shortlist", lambda candidate: candidate.neighbour != F.col("name")),
        1,
        k,
    )
    return (
        join_lookup(queries, neighbour_lists, ["point"])
        .select("name", F.posexplode(other_neighbours).alias("position", "found"))
        .select(
            "name",
            (F.col("position") + 1).alias("rank"),
            "found.neighbour",
            "found.distance_m",
        )
    )


def _join_within_radius(
    queries: DataFrame, targets: DataFrame, radius: float, same: Sequence[str] = ()
) -> DataFrame:
    """Join each query ``point`` to the targets (``there``) within ``radius``. Queries must be sparse at that scale."""
    nearby_cells = F.explode(
        geo.neighbour_cells(
            F.col("point"), radius + _TOLERANCE_M, 2 * (radius + _TOLERANCE_M)
        )
    )
    return (
        targets.withColumn(
            "block", geo.cell(F.col("there"), 2 * (radius + _TOLERANCE_M))
        )
        .transform(
            join_lookup, queries.withColumn("block", nearby_cells), [*same, "block"]
        )
        .filter(geo.chord_distance(F.col("point"), F.col("there")) <= radius)
        .drop("block")
    )


def _clique_side_length(radius: float) -> float:
    """Return the side length of a clique cell, in which all points are within ``radius`` of each other."""
    return (radius - _TOLERANCE_M) / math.sqrt(3)


def build_proximity_edges(
    points: DataFrame, radius_m: float, same: Sequence[str] = ()
) -> DataFrame:
    """Build a sparse edge list with the same connected components as linking all points within ``radius_m``.

    Only points with equal values in the ``same`` columns are linked. A clique cell needs one edge per point, to its
    representative (``leader``), and two cells need only one edge between them. Bounding boxes and one sample point
    per cell usually decide whether that edge exists; otherwise the cells are subdivided until one of them is small.
    """
    radius = geo.arc_to_chord(radius_m)
    cell_size = _clique_side_length(radius)
    indexed_points = points.select(
        *same, "name", "point", geo.cell(F.col("point"), cell_size).alias("cube")
    )
    leaders = indexed_points.groupBy(*same, "cube").agg(F.min("name").alias("leader"))
    members = materialize(
        join_lookup(indexed_points, leaders, [*same, "cube"]).drop("cube")
    )
    locations = members.drop("name").distinct()
    edges = members.select("name", "leader")

    def make_cell_id(depth: int) -> Column:
        return F.struct(
            "leader", geo.cell(F.col("point"), cell_size / 2**depth).alias("cube")
        )

    def summarize_cells(depth: int) -> DataFrame:
        cell_summary = F.struct(
            "id",
            F.count("*").alias("size"),
            F.min("point").alias("sample"),
            geo.bounding_box(F.col("point")).alias("box"),
        )
        with_cell_ids = locations.withColumns(
            {"id": make_cell_id(depth), "parent": make_cell_id(max(depth - 1, 0))}
        )
        return with_cell_ids.groupBy(*same, "id", "parent").agg(
            cell_summary.alias("patch")
        )

    left, right = F.col("one"), F.col("other")
    root_cells = summarize_cells(0)
    cell_pairs = _join_within_radius(
        root_cells.select(
            *same, F.col("patch").alias("one"), F.col("patch.sample").alias("point")
        ),
        root_cells.select(
            *same, F.col("patch").alias("other"), F.col("patch.sample").alias("there")
        ),
        3 * radius,
        same,
    ).filter(left.id.leader < right.id.leader)
    pair_action = (
        F.when(geo.chord_distance(left.sample, right.sample) <= radius, "linked")
        .when(F.least(left.size, right.size) <= _SMALL_POINT_COUNT, "compare")
        .otherwise("divide")
    )
    edge_cols = [left.id.leader.alias("name"), right.id.leader.alias("leader")]

    depth = 0
    while True:
        candidate_pairs = cell_pairs.filter(
            geo.min_box_distance(left.box, right.box) <= radius
        ).select(
            *edge_cols,
            left.id.alias("one_id"),
            right.id.alias("other_id"),
            pair_action.alias("verdict"),
        )
        candidate_pairs, dense_pair_count = materialize_and_measure(
            candidate_pairs, F.count_if(F.col("verdict") == "divide")
        )
        cell_points = locations.select(make_cell_id(depth), "point")
        pairwise_matches = (
            candidate_pairs.filter(F.col("verdict") == "compare")
            .join(cell_points.toDF("one_id", "point"), "one_id")
            .join(cell_points.toDF("other_id", "there"), "other_id")
            .filter(geo.chord_distance(F.col("point"), F.col("there")) <= radius)
        )
        sample_matches = candidate_pairs.filter(F.col("verdict") == "linked")
        new_edges = (
            sample_matches.select("name", "leader")
            .union(pairwise_matches.select("name", "leader"))
            .distinct()
        )
        edges = edges.union(new_edges)
        if not dense_pair_count:
            return edges
        depth += 1
        child_cells = summarize_cells(depth).select("parent", "patch")
        cell_pairs = (
            candidate_pairs.filter(F.col("verdict") == "divide")
            .join(new_edges, ["name", "leader"], "left_anti")
            .join(child_cells.toDF("one_id", "one"), "one_id")
            .join(child_cells.toDF("other_id", "other"), "other_id")
        )


def find_density_clusters(
    points: DataFrame, radius_m: float, min_points: int
) -> DataFrame:
    """Run DBSCAN and return ``name``, ``is_core`` and ``cluster`` (its minimum core point name, or null for noise).

    A border point joins the neighbouring cluster with the smallest label. As in Gan and Tao, "DBSCAN Revisited"
    (2015), all points in a clique cell that holds at least ``min_points`` are core points without any comparison,
    so only points in sparse cells need a neighbourhood query.
    """
    radius = geo.arc_to_chord(radius_m)
    locations = points.groupBy("point").agg(
        F.min("name").alias("name"), F.count("*").alias("weight")
    )
    locations = locations.withColumn(
        "cube", geo.cell(F.col("point"), _clique_side_length(radius))
    )
    dense_cell_flags = locations.groupBy("cube").agg(
        (F.sum("weight") >= min_points).alias("in_full_cube")
    )
    locations = materialize(
        join_lookup(locations, dense_cell_flags, ["cube"]).drop("cube")
    )

    targets = locations.select(F.col("point").alias("there"), "weight")
    non_core_points = materialize(
        _join_within_radius(
            locations.filter("not in_full_cube").select("point"), targets, radius
        )
        .groupBy("point")
        .agg(F.sum("weight").alias("around"))
        .filter(F.col("around") < min_points)
        .select("point")
    )
    core_points = locations.join(non_core_points, "point", "left_anti").select(
        "name", "point"
    )
    core_points = label_components(
        core_points, "name", build_proximity_edges(core_points, radius_m), "cluster"
    )
    border_points = (
        _join_within_radius(
            non_core_points,
            core_points.select(F.col("point").alias("there"), "cluster"),
            radius,
        )
        .groupBy("point")
        .agg(F.min("cluster").alias("cluster"))
    )
    labels = core_points.select("point", "cluster", F.lit(True).alias("is_core")).union(
        border_points.select("*", F.lit(False))
    )
    labelled_points = join_lookup(points, labels, ["point"], "left")
    return labelled_points.select("name", "is_core", "cluster").fillna(
        {"is_core": False}
    )
