"""Exact geospatial nearest-neighbour search between two large datasets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from chartlake.operators.joins import BROADCAST_BYTES, broadcast_if_small, skew_join
from chartlake.operators.partitioning import repartition_across_cores
from chartlake.workspace import materialize

EARTH_RADIUS_KM = 6371

# A cell index is a coordinate in billionths of a degree with its lowest bits dropped. Dropping 40
# bits gives a single global cell, and each finer level splits a cell into a 4x4 grid.
_DROPPED_BITS = range(40, -1, -2)
_FAN_OUT = 16
_CELL_BYTES = 128
# Floating-point tolerance on the unit sphere, equivalent to a few micrometres on the ground.
_TOLERANCE = 1e-12
_AXES = "xyz"


def find_nearest_site(points: DataFrame, sites: DataFrame) -> DataFrame:
    """Return the nearest ``site`` and its great-circle ``distance_km`` for each ``point``.

    Each input has its id column (``point`` or ``site``), ``lat`` and ``lon``. Ties are broken by
    the smallest site id. If there are no sites, the site and distance are null.

    Sites are indexed in a hierarchical grid, where each cell has a bounding box and one
    representative site. The search descends level by level, pruning cells whose bounding box is
    farther from the point than some representative. Each point is therefore compared with only a
    few cells per level, however dense or sparse the surrounding sites are.
    """
    sites = materialize(
        _with_cell_and_position(
            sites.groupBy("lat", "lon").agg(F.min("site").alias("site"))
        )
    )
    cells = materialize(_build_grid_cells(sites))
    level_stats = cells.groupBy("bits").agg(
        F.count("*").alias("cells"), F.max("sites").alias("fullest")
    )
    levels = sorted(level_stats.take(len(_DROPPED_BITS)), reverse=True)
    if not levels:
        null_site = F.lit(None).cast(sites.schema["site"].dataType)
        return points.select(
            "point", null_site.alias("site"), F.expr("double(NULL) AS distance_km")
        )

    bits = _DROPPED_BITS[0]
    indexed_points = _with_cell_and_position(repartition_across_cores(points, "point"))
    candidates = _coarsen(indexed_points, bits).withColumn("bound", F.lit(float("inf")))
    for level in _select_search_levels(levels):
        children = cells.where(F.col("bits") == level.bits)
        if level.cells * _CELL_BYTES <= BROADCAST_BYTES:
            children = F.broadcast(children)
        candidates = _refine_candidate_cells(candidates, children, bits - level.bits)
        bits = level.bits

    cell_sites = _coarsen(sites, bits).selectExpr(
        "row", "col", "site", "lat site_lat", "lon site_lon"
    )
    distances = skew_join(
        candidates, broadcast_if_small(cell_sites), ["row", "col"]
    ).withColumn("distance_km", great_circle_km("lat", "lon", "site_lat", "site_lon"))
    nearest = F.min(F.struct(F.round("distance_km", 9), "site", "distance_km")).alias(
        "best"
    )
    return (
        distances.groupBy("point")
        .agg(nearest)
        .select("point", "best.site", "best.distance_km")
    )


def great_circle_km(lat: str, lon: str, other_lat: str, other_lon: str) -> Column:
    """Return the haversine distance in kilometres between two positions given in degrees."""
    haversine = (
        f"pow(sin(radians({other_lat} - {lat}) / 2), 2) + cos(radians({lat}))"
        f" * cos(radians({other_lat})) * pow(sin(radians({other_lon} - {lon}) / 2), 2)"
    )
    return F.expr(f"2 * {EARTH_RADIUS_KM} * asin(sqrt(least(1, {haversine})))")


def _with_cell_and_position(locations: DataFrame) -> DataFrame:
    """Add the finest grid cell and Cartesian coordinates on the unit sphere.

    Cartesian coordinates need no special handling at the poles or the antimeridian.
    """
    rounded = locations.withColumns(
        {c: F.col(c).cast("decimal(12,9)") for c in ("lat", "lon")}
    )
    return rounded.selectExpr(
        "*",
        "bigint((lat + 90) * 1000000000) AS row",
        "bigint((lon + 180) * 1000000000) AS col",
        "cos(radians(lat)) * cos(radians(lon)) AS x",
        "cos(radians(lat)) * sin(radians(lon)) AS y",
        "sin(radians(lat)) AS z",
    )


def _coarsen(rows: DataFrame, bits: int | str) -> DataFrame:
    return rows.withColumns(
        {c: F.expr(f"shiftright({c}, {bits})") for c in ("row", "col")}
    )


def _build_grid_cells(sites: DataFrame) -> DataFrame:
    """Return each level's non-empty cells with bounding box, representative site and site count."""
    sites_by_level = sites.withColumn("bits", F.explode(F.lit(list(_DROPPED_BITS))))
    bbox = (
        F.expr(f"{agg}({axis}) AS {agg}_{axis}")
        for axis in _AXES
        for agg in ("min", "max")
    )
    representative = (F.first(axis).alias(f"witness_{axis}") for axis in _AXES)
    cells = _coarsen(sites_by_level, "bits").groupBy("bits", "row", "col")
    return cells.agg(F.count("*").alias("sites"), *bbox, *representative)


def _select_search_levels(levels: list[Row]) -> list[Row]:
    """Select levels from the finest with few cells to the first with few sites per cell.

    Levels that do not split any cell are skipped.
    """
    selected = [[level for level in levels if level.cells <= _FAN_OUT][-1]]
    for level in levels:
        if selected[-1].fullest > _FAN_OUT and level.cells > selected[-1].cells:
            selected.append(level)
    return selected


def _refine_candidate_cells(
    candidates: DataFrame, children: DataFrame, bits: int
) -> DataFrame:
    """Replace each point's candidate cells with the children that may contain its nearest site."""
    by_parent = _coarsen(
        children.selectExpr("*", "row AS child_row", "col AS child_col"), bits
    )
    bbox_dist_sq = " + ".join(
        f"pow(greatest(min_{a} - {a}, {a} - max_{a}, 0), 2)" for a in _AXES
    )
    representative_dist_sq = " + ".join(f"pow(witness_{a} - {a}, 2)" for a in _AXES)
    point_cols = ("point", "lat", "lon", *_AXES)
    within_bound = f"reach <= bound + {_TOLERANCE}"
    return (
        skew_join(candidates, by_parent, ["row", "col"])
        .selectExpr(
            *point_cols,
            "child_row AS row",
            "child_col AS col",
            f"sqrt({bbox_dist_sq}) AS reach",
            f"least(bound, sqrt({representative_dist_sq})) AS bound",
        )
        .where(within_bound)
        .withColumn("bound", F.min("bound").over(Window.partitionBy("point")))
        .where(within_bound)
        .drop("reach")
    )
