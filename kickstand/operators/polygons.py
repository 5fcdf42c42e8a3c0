"""Parse polygons from well-known text (WKT) and run point-in-polygon lookups."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    element_at,
    explode,
    expr,
    flatten,
    floor,
    forall,
    greatest,
    isnull,
    least,
    regexp_replace,
    sequence,
    split,
    struct,
    substring_index,
    transform,
    trim,
    upper,
    when,
)

from kickstand.functions.geo import Position
from kickstand.operators.lookup import Lookup

# Patterns for normalized WKT (upper case, no optional whitespace). The quantifiers are
# possessive, so a ring of any length is matched without recursion.
_NUMBER = r"[-+]?+(?:\d++\.?+\d*+|\.\d++)(?:E[-+]?+\d++)?+"
_POINT = rf"{_NUMBER} {_NUMBER}"
_RING = rf"\({_POINT}(?:,{_POINT}){{3,}}+\)"
_POLYGON = rf"\({_RING}(?:,{_RING})*+\)"
_GEOMETRY = rf"^(?:POLYGON{_POLYGON}|MULTIPOLYGON\({_POLYGON}(?:,{_POLYGON})*+\))\z"

# Points within this many degrees of an edge are on the boundary. Just above float parsing error.
_BOUNDARY_TOLERANCE = 1e-13

_RASTER_WIDTH = 160
_RASTER_MARGIN = 1e-9


def parse_polygons(wkt_col: str) -> Column:
    """Parse a POLYGON or MULTIPOLYGON into polygons of rings of ``(lng, lat)``; null if malformed.

    A polygon's first ring is its exterior and the others are holes. See also ``rings_are_closed``.
    """
    normalized = trim(regexp_replace(upper(wkt_col), r"\s+", " "))
    compact = regexp_replace(normalized, r" ?([(),]) ?", "$1")
    body = regexp_replace(compact, r"^[A-Z]+\(+|\)+\z", "")

    def parse_point(point: Column) -> Column:
        lng, lat = (
            substring_index(point, " ", index).cast("double") for index in (1, -1)
        )
        return struct(lng.alias("lng"), lat.alias("lat"))

    def parse_ring(ring: Column) -> Column:
        return transform(split(ring, ","), parse_point)

    def parse_polygon(polygon: Column) -> Column:
        return transform(split(polygon, r"\),\("), parse_ring)

    return when(
        compact.rlike(_GEOMETRY), transform(split(body, r"\)\),\(\("), parse_polygon)
    )


def rings_are_closed(polygons_col: str) -> Column:
    """Check that every ring of the parsed polygons has the same first and last point."""
    return forall(flatten(polygons_col), lambda ring: ring[0] == element_at(ring, -1))


class RegionIndex:
    """Spatial index of the edges of named regions, bucketed by latitude band.

    A ray cast due east can only cross edges in the point's own band, so a lookup is one equi-join
    on the band and a test against a few edges, with no aggregation afterwards. The band height is
    the mean edge height, which keeps the index within three entries per edge.
    """

    def __init__(self, regions: DataFrame, name: str, polygons_col: str) -> None:
        self._edges = edges = _edges(regions, name, polygons_col)
        stats = edges.selectExpr(
            "avg(abs(y2 - y1))", "min(x1)", "max(x1)", "min(y1)", "max(y1)"
        )
        mean_height, west, east, south, north = (
            value or 0.0 for value in stats.first()
        )
        self._origin = {"x": west, "y": south}
        self._cell_side = max(east - west, north - south) / _RASTER_WIDTH or 1.0
        self._band_height = mean_height or 1.0
        bands = (
            edges.withColumn(
                "band", explode(sequence(self._band("y1"), self._band("y2")))
            )
            .groupBy("band", "region", "polygon_no")
            .agg(
                F.min(least("x1", "x2")).alias("west"),
                F.max(greatest("x1", "x2")).alias("east"),
                collect_list(struct("x1", "y1", "x2", "y2")).alias("edges"),
            )
            .groupBy("band")
            .agg(
                collect_list(struct("region", "west", "east", "edges")).alias("_pieces")
            )
        )
        self._bands = Lookup(bands, "band")

    def locate(self, points: DataFrame, position: Position, name: str) -> DataFrame:
        """Add column ``name`` with the region that strictly contains each point, or null.

        If several regions contain the point, the one that sorts first is used.
        """
        return self._cast_rays(points, position, name, self._band(position[0]))

    def locate_many(
        self, points: DataFrame, position: Position, name: str
    ) -> DataFrame:
        """Like ``locate``, but for millions of points: ray-cast only those near a boundary."""
        y, x = position
        cell = expr(
            f"({self._raster_index(x, 'x')} AS i, {self._raster_index(y, 'y')} AS j)"
        )
        band = when(isnull("_is_clear"), self._band(y))
        located = self._cast_rays(
            self._raster.attach(points, cell), position, name, band
        )
        return located.withColumn(name, coalesce("_region", name)).drop(
            "_region", "_is_clear"
        )

    @cached_property
    def _raster(self) -> Lookup:
        """Cell-to-region lookup for the cells of a fixed raster that are not near any edge."""

        def explode_cell_range(axis: str) -> Column:
            first = self._raster_index(
                f"least({axis}1, {axis}2) - {_RASTER_MARGIN}", axis
            )
            last = self._raster_index(
                f"greatest({axis}1, {axis}2) + {_RASTER_MARGIN}", axis
            )
            return expr(f"explode(sequence({first}, {last}))")

        def centre(index: str, axis: str) -> str:
            return f"{self._origin[axis]}D + ({index} + 0.5D) * {self._cell_side}D AS {axis}"

        edge_cells = self._edges.withColumn("i", explode_cell_range("x")).withColumn(
            "j", explode_cell_range("y")
        )
        centres = (
            self._edges.sparkSession.range(_RASTER_WIDTH**2)
            .selectExpr(f"id div {_RASTER_WIDTH} AS i", f"id % {_RASTER_WIDTH} AS j")
            .join(edge_cells.select("i", "j").distinct(), ["i", "j"], "left_anti")
            .selectExpr(
                "(i, j) AS cell",
                "true AS _is_clear",
                centre("i", "x"),
                centre("j", "y"),
            )
        )
        return Lookup(
            self.locate(centres, ("y", "x"), "_region").drop("x", "y"), "cell"
        )

    def _raster_index(self, value: str, axis: str) -> str:
        return f"floor(({value} - {self._origin[axis]}D) / {self._cell_side}D)"

    def _cast_rays(
        self, points: DataFrame, position: Position, name: str, band: Column
    ) -> DataFrame:
        y, x = position
        matches = f"filter(_pieces, piece -> {_contains('piece', x, y)})"
        joined = self._bands.attach(points, band)
        return joined.selectExpr(
            "* EXCEPT (_pieces)", f"array_min({matches}.region) AS {name}"
        )

    def _band(self, lat: str) -> Column:
        return floor(col(lat) / self._band_height)


def _edges(regions: DataFrame, name: str, polygons_col: str) -> DataFrame:
    starts, ends = (f"slice(ring, {first}, size(ring) - 1)" for first in (1, 2))
    return (
        regions.selectExpr(
            f"{name} AS region", f"posexplode({polygons_col}) AS (polygon_no, rings)"
        )
        .selectExpr("region", "polygon_no", "explode(rings) AS ring")
        .selectExpr(
            "region", "polygon_no", f"inline(arrays_zip({starts}, {ends})) AS (a, b)"
        )
        .selectExpr(
            "region", "polygon_no", "a.lng x1", "a.lat y1", "b.lng x2", "b.lat y2"
        )
    )


def _contains(polygon: str, x: str, y: str) -> str:
    """Build SQL for the even-odd rule over one polygon's edges.

    The crossing count is null if the point lies on an edge.
    """
    cross = f"((e.x2 - e.x1) * ({y} - e.y1) - (e.y2 - e.y1) * ({x} - e.x1))"
    straddles = f"(e.y1 > {y}) != (e.y2 > {y})"
    crossing = f"""
        CASE
            WHEN {x} > greatest(e.x1, e.x2) OR ({y} - e.y1) * ({y} - e.y2) > 0 THEN 0
            WHEN {x} < least(e.x1, e.x2) THEN int({straddles})
            WHEN abs({cross}) <= hypot(e.x2 - e.x1, e.y2 - e.y1) * {_BOUNDARY_TOLERANCE} THEN NULL
            ELSE int({straddles} AND ({cross} > 0) = (e.y2 > e.y1))
        END
    """
    n_crossings = f"aggregate({polygon}.edges, 0, (n, e) -> n + {crossing})"
    return f"{x} > {polygon}.west AND {x} < {polygon}.east AND {n_crossings} % 2 = 1"
