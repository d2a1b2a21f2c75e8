"""Exact geospatial k-nearest-neighbour search over artists, without a cross join.

Points are indexed in a multi-resolution 3D grid in Earth-centred Cartesian coordinates. The
smallest cell that contains a point and enough artists bounds that point's search radius. The radius
thus ranges from a few metres in dense areas to the maximum distance in sparse ones.
"""

from math import ceil, log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_list,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    size,
    sqrt,
    struct,
)

from playmart.functions.geo import (
    cartesian_metres,
    great_circle_metres,
    is_valid_coordinate,
)
from playmart.functions.values import is_non_empty
from playmart.operators.joins import lookup
from playmart.operators.ranking import top_k_per_group
from playmart.sources.scratch import materialize

_COORDINATE_COLUMNS = ["latitude", "longitude"]
_AXES = ["x", "y", "z"]
_GRID_CELL_COLUMNS = ["side", "cell_x", "cell_y", "cell_z"]
# Distances are rounded to whole metres, so a point this much farther away may still tie.
_TIE_TOLERANCE_METRES = 1.01


def find_nearest_artists(
    catalog: DataFrame, k: int = 5, max_metres: int = 50_000
) -> DataFrame:
    """Return the `k` nearest neighbours within `max_metres` of each artist with valid coordinates.

    Distances are rounded to whole metres, and ties are broken by ascending artist id.
    """
    artists = materialize(_get_artist_coordinates(catalog))
    # Among artists with identical coordinates, only the k + 1 smallest ids can be neighbours.
    eligible_artists = top_k_per_group(
        artists, _COORDINATE_COLUMNS, ["artist_id"], k + 1
    )
    points = materialize(
        eligible_artists.groupBy(*_COORDINATE_COLUMNS)
        .agg(collect_list("artist_id").alias("residents"))
        .withColumns(cartesian_metres(*_COORDINATE_COLUMNS))
    )
    order_by = ["metres", "other_artist_id"]
    candidates = _candidates(points, k + 1, max_metres)
    point_neighbours = top_k_per_group(
        candidates, _COORDINATE_COLUMNS, order_by, k + 1
    ).drop("position")

    artist_pairs = lookup(artists, point_neighbours, _COORDINATE_COLUMNS).where(
        "artist_id <> other_artist_id"
    )
    nearest = top_k_per_group(artist_pairs, ["artist_id"], order_by, k)
    return nearest.select("artist_id", "position", "other_artist_id", "metres")


def _get_artist_coordinates(catalog: DataFrame) -> DataFrame:
    """Return the minimum valid (latitude, longitude) pair for each artist."""
    records = catalog.withColumnsRenamed(
        {f"artist_{name}": name for name in _COORDINATE_COLUMNS}
    )
    return (
        records.where(
            is_non_empty("artist_id") & is_valid_coordinate(*_COORDINATE_COLUMNS)
        )
        .groupBy("artist_id")
        .agg(F.min(struct(*_COORDINATE_COLUMNS)).alias("point"))
        .select("artist_id", "point.*")
    )


def _candidates(points: DataFrame, k: int, max_metres: int) -> DataFrame:
    """Return a superset of each point's `k` nearest artists, with their distances."""
    max_radius = max_metres + _TIE_TOLERANCE_METRES
    cell_sizes = [2**level for level in range(1, ceil(log2(max_radius)) + 1)]
    indexed_points = points.withColumn("side", explode(lit(cell_sizes))).withColumns(
        {f"cell_{axis}": _cell_index(col(axis)) for axis in _AXES}
    )

    # Use cells at least as wide as the search radius, so at most three are probed per axis.
    radius = col("reach")
    probes = _with_search_radius(indexed_points, k, max_radius).withColumn(
        "side",
        array_min(F.filter(lit(cell_sizes), lambda cell_size: cell_size >= radius)),
    )
    for axis in _AXES:
        cell_range = sequence(
            _cell_index(col(axis) - radius), _cell_index(col(axis) + radius)
        )
        probes = probes.withColumn(f"cell_{axis}", explode(cell_range))

    targets = indexed_points.select(
        *_GRID_CELL_COLUMNS,
        struct(*_COORDINATE_COLUMNS, *_AXES, "residents").alias("other"),
    )
    # Prevent a broadcast join: Spark's size estimate ignores the explode across grid levels.
    targets = targets.hint("merge")
    metres = great_circle_metres(
        *_COORDINATE_COLUMNS, "other.latitude", "other.longitude"
    )
    return (
        lookup(probes, targets, _GRID_CELL_COLUMNS)
        .where(
            _euclidean_norm(*(col(axis) - col(f"other.{axis}") for axis in _AXES))
            <= radius
        )
        .withColumn("metres", floor(metres + 0.5))
        .where(col("metres") <= max_metres)
        .select(
            *_COORDINATE_COLUMNS,
            "metres",
            explode("other.residents").alias("other_artist_id"),
        )
    )


def _with_search_radius(
    indexed_points: DataFrame, k: int, max_radius: float
) -> DataFrame:
    """Return each point with a Euclidean search radius (`reach`) covering its `k` nearest artists.

    For a cell with at least `k` artists, the distance to the farthest corner of their bounding box
    is an upper bound. The radius is capped at `max_radius`.
    """
    dense_cells = (
        indexed_points.groupBy(*_GRID_CELL_COLUMNS)
        .agg(
            F.sum(size("residents")).alias("artists"),
            *(F.min(axis).alias(f"min_{axis}") for axis in _AXES),
            *(F.max(axis).alias(f"max_{axis}") for axis in _AXES),
        )
        .where(col("artists") >= k)
    )
    max_corner_distance = _euclidean_norm(
        *(greatest(col(a) - col(f"min_{a}"), col(f"max_{a}") - col(a)) for a in _AXES)
    )
    return (
        lookup(indexed_points, dense_cells, _GRID_CELL_COLUMNS, "left")
        .groupBy(*_COORDINATE_COLUMNS, *_AXES)
        .agg(
            least(
                F.min(max_corner_distance) + _TIE_TOLERANCE_METRES, lit(max_radius)
            ).alias("reach")
        )
    )


def _cell_index(coordinate: Column) -> Column:
    return floor(coordinate / col("side"))


def _euclidean_norm(x: Column, y: Column, z: Column) -> Column:
    return sqrt(x * x + y * y + z * z)
