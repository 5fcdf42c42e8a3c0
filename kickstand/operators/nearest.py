"""Exact nearest-neighbour searches on the sphere, at any range, without a cross join.

Sites are aggregated into a hierarchical grid. Each point starts with a few coarse cells and, at
each level, expands only those that can still affect its result. Dense areas and remote points
therefore both cost a few dozen comparisons per level.

``points`` are distinct rows with ``layer``, ``lat``, ``lng`` and any other columns. A point is only
matched to sites in the same layer.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, lit, row_number, sqrt

from kickstand.functions.geo import haversine_distance, unit_vector
from kickstand.operators.skew import broadcast_if_small, materialize_sized
from kickstand.rules import EARTH_RADIUS_METRES

# At zoom z a cell is 2**-z degrees wide: from 256 degrees down to below a centimetre.
_ZOOM_LEVELS = range(-8, 25, 2)
_MAX_INITIAL_CELLS = 64
_MAX_LEAF_SITES = 16
_AXES = ("x", "y", "z")
# Upper bound on the size of a cell in bytes, excluding its layer.
_CELL_BYTES = 128
_RADIANS_PER_METRE = 1 / EARTH_RADIUS_METRES


def find_nearest_sites(
    points: DataFrame, sites: DataFrame, k: int = 1, whole_metres: bool = False
) -> DataFrame:
    """Join each point to its ``k`` nearest sites, breaking ties by site id.

    ``sites`` has columns ``(layer, site_id, lat, lng)``. Adds ``site_id``, ``site_lat``,
    ``site_lng``, ``site_rank`` and ``distance_m`` to the points. If ``whole_metres`` is set, the
    distance is rounded before ranking.
    """
    # Among sites with identical coordinates, only the k lowest ids can appear in the result.
    location_window = Window.partitionBy("layer", "lat", "lng").orderBy("site_id")
    candidate_sites = (
        sites.withColumn("place", row_number().over(location_window))
        .filter(col("place") <= k)
        .selectExpr(
            "layer", "site_id", "lat AS site_lat", "lng AS site_lng", "1 AS weight"
        )
    )
    per_point = Window.partitionBy(points.columns)
    # Rounding can make a slightly farther site tie with a nearer one.
    tolerance = _RADIANS_PER_METRE * (2 if whole_metres else 1e-3)

    def prune(cells: DataFrame) -> DataFrame:
        """Drop cells outside a radius that is guaranteed to contain k sites."""
        n_within = (
            F.sum("weight").over(per_point.orderBy("far")) if k > 1 else col("weight")
        )
        radius = expr(f"min(if(n_within >= {k}, far, NULL))").over(per_point)
        bounded = cells.withColumn("n_within", n_within).withColumn("reach", radius)
        return bounded.filter(f"reach IS NULL OR near <= reach + {tolerance}")

    pairs = _search_grid(points, candidate_sites, prune)
    if whole_metres:
        pairs = pairs.withColumn("distance_m", expr("floor(distance_m + 0.5D)"))
    return (
        pairs.select(*points.columns, "site_id", "site_lat", "site_lng", "distance_m")
        .withColumn(
            "site_rank", row_number().over(per_point.orderBy("distance_m", "site_id"))
        )
        .filter(col("site_rank") <= k)
    )


def find_nearest_sites_local(
    points: np.ndarray, sites: np.ndarray, k: int, max_metres: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Find each point's ``k`` nearest sites within ``max_metres``, in memory.

    NumPy version of ``find_nearest_sites`` for a layer whose ``(lat, lng)`` rows fit in one task.
    Yields each point's site indices and distances, nearest first, breaking ties by index. Sites
    are sorted along one axis, and each point scans only the range that could hold a nearer site.
    """
    vectors = _unit_vectors(sites)
    axis = vectors.std(axis=1).argmax()
    order = vectors[axis].argsort()
    vectors = np.ascontiguousarray(vectors[:, order])
    for point, query in zip(points, _unit_vectors(points).T):
        mid = vectors[axis].searchsorted(query[axis])
        width = max(k, math.isqrt(k * len(order)))
        chords = _chord_distances(vectors[:, max(mid - width, 0) : mid + width], query)
        upper_bound = np.partition(chords, k - 1)[k - 1] if k <= len(chords) else np.inf
        radius = (
            min(upper_bound, max_metres * _RADIANS_PER_METRE)
            + 1e-3 * _RADIANS_PER_METRE
        )
        start, end = vectors[axis].searchsorted(
            [query[axis] - radius, query[axis] + radius]
        )
        candidates = order[start:end][
            _chord_distances(vectors[:, start:end], query) <= radius
        ]
        distances = _great_circle_metres(point, sites[candidates])
        ranked = np.lexsort((candidates, distances))[:k]
        ranked = ranked[distances[ranked] <= max_metres]
        yield candidates[ranked], distances[ranked]


def _unit_vectors(positions: np.ndarray) -> np.ndarray:
    lat, lng = np.radians(positions).T
    return np.array([np.cos(lat) * np.cos(lng), np.cos(lat) * np.sin(lng), np.sin(lat)])


def _chord_distances(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    return np.sqrt(np.square(vectors - query[:, None]).sum(axis=0))


def _great_circle_metres(point: np.ndarray, sites: np.ndarray) -> np.ndarray:
    """Compute ``haversine_distance`` in NumPy, with the same order of operations."""
    lat_term, lng_term = np.square(np.sin(np.radians(sites - point) / 2)).T
    haversine = (
        lat_term
        + np.cos(np.radians(point[0])) * np.cos(np.radians(sites[:, 0])) * lng_term
    )
    half_angle = np.arctan2(np.sqrt(abs(haversine)), np.sqrt(abs(1 - haversine)))
    return half_angle * (2 * EARTH_RADIUS_METRES)


def compute_distance_to_quota(points: DataFrame, sites: DataFrame) -> DataFrame:
    """Compute the ``distance_m`` at which cumulative site weight reaches each point's ``quota``.

    ``sites`` has columns ``(layer, lat, lng, weight)``. A point is omitted if its layer's total
    weight is below the quota. Only cells near that distance are expanded; cells entirely within it
    just contribute their total weight.
    """
    point_key = [name for name in points.columns if name != "quota"]
    per_point = Window.partitionBy(point_key)
    by_location = sites.groupBy(
        "layer", expr("lat AS site_lat"), expr("lng AS site_lng")
    )

    def prune(cells: DataFrame) -> DataFrame:
        for order_col, bound_col in (("near", "at_least"), ("far", "at_most")):
            cells = cells.withColumn(
                "gathered", F.sum("weight").over(per_point.orderBy(order_col))
            )
            quota_distance = expr(f"min(if(gathered >= quota, {order_col}, NULL))")
            cells = cells.withColumn(bound_col, quota_distance.over(per_point))
        inner_weight = expr("sum(if(far < at_least, weight, 0))").over(per_point)
        remaining = cells.withColumn("quota", col("quota") - inner_weight)
        return remaining.filter("far >= at_least AND near <= at_most")

    return (
        _search_grid(
            points, by_location.agg(F.sum("weight").alias("weight")), prune, point_key
        )
        .withColumn("gathered", F.sum("weight").over(per_point.orderBy("distance_m")))
        .filter("gathered >= quota")
        .groupBy(point_key)
        .agg(F.min("distance_m").alias("distance_m"))
    )


def _search_grid(
    points: DataFrame,
    sites: DataFrame,
    prune: Callable[[DataFrame], DataFrame],
    point_key: list[str] | None = None,
) -> DataFrame:
    """Join each point to the sites in the cells that ``prune`` keeps, adding ``distance_m``.

    ``prune`` receives each point's candidate cells with their ``weight``, plus ``near`` and
    ``far``: lower and upper bounds on the chord distance to their sites on the unit sphere.
    """
    sites, site_bytes = materialize_sized(sites)
    # All pruning is per point, so points are shuffled only here as long as cells can be broadcast.
    frontier = points.repartition(*(point_key or points.columns))
    frontier = frontier.withColumns(unit_vector(("lat", "lng")))
    point_cols = frontier.columns
    join_keys = ["layer"]
    parent_zoom = "NULL"
    centre_distance = _euclidean_norm(f"{axis} - centre_{axis}" for axis in _AXES)
    bounds = {
        "near": centre_distance - col("radius"),
        "far": centre_distance + col("radius"),
    }
    for level in _plan_zoom_levels(sites):
        cells = broadcast_if_small(
            _aggregate_cells(sites, level.zoom, parent_zoom), level.n_bytes
        )
        candidate_cells = prune(frontier.join(cells, join_keys).withColumns(bounds))
        frontier = candidate_cells.selectExpr(*point_cols, "cell AS parent")
        join_keys = ["layer", "parent"]
        parent_zoom = level.zoom

    leaves = broadcast_if_small(
        sites.withColumn("parent", _grid_cell(parent_zoom)), site_bytes
    )
    distance = haversine_distance(("lat", "lng"), ("site_lat", "site_lng"))
    return frontier.join(leaves, join_keys).withColumn("distance_m", distance)


def _grid_cell(zoom: int | str) -> Column:
    row, column = (f"floor(site_{axis} * pow(2, {zoom}))" for axis in ("lat", "lng"))
    return expr(f"({row}, {column})")


def _euclidean_norm(components: Iterable[str]) -> Column:
    return sqrt(expr(" + ".join(f"pow({component}, 2)" for component in components)))


def _plan_zoom_levels(sites: DataFrame) -> list[Row]:
    """Select zoom levels, from the finest with few cells down to one with few sites per cell."""
    zoom_stats = (
        sites.withColumn("zoom", explode(lit(list(_ZOOM_LEVELS))))
        .groupBy("zoom", "layer", _grid_cell("zoom"))
        .count()
        .groupBy("zoom", "layer")
        .agg(count("*").alias("n_cells"), F.max("count").alias("n_sites"))
        .groupBy("zoom")
        .agg(
            F.max("n_cells").alias("n_cells"),
            F.max("n_sites").alias("n_sites"),
            expr(f"sum(n_cells * (octet_length(layer) + {_CELL_BYTES})) AS n_bytes"),
        )
    )
    levels: list[Row] = []
    for level in sorted(zoom_stats.collect()):
        if not levels or level.n_cells <= _MAX_INITIAL_CELLS:
            levels = [level]
        elif (
            levels[-1].n_sites > _MAX_LEAF_SITES and level.n_bytes > levels[-1].n_bytes
        ):
            levels.append(level)
    return levels


def _aggregate_cells(sites: DataFrame, zoom: int, parent_zoom: int | str) -> DataFrame:
    """Compute the total weight and bounding sphere of the sites in each non-empty cell."""
    diagonal = _euclidean_norm(f"max({axis}) - min({axis})" for axis in _AXES)
    return (
        sites.withColumns(unit_vector(("site_lat", "site_lng")))
        .groupBy(
            "layer",
            _grid_cell(parent_zoom).alias("parent"),
            _grid_cell(zoom).alias("cell"),
        )
        .agg(
            F.sum("weight").alias("weight"),
            *(
                expr(f"(min({axis}) + max({axis})) / 2 AS centre_{axis}")
                for axis in _AXES
            ),
            (diagonal / 2).alias("radius"),
        )
    )
