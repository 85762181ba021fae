"""Exact nearest-neighbour search on a sphere, using equi-joins on a hierarchical grid."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, asin, col, cos, floor, radians, sin, sqrt, when

from carelake.functions.records import alias_columns

EARTH_RADIUS_KM = 6371

# Cubic cell edge lengths in earth radii: one cell for the whole earth, then 400, 25 and 1.6 km.
CELL_EDGES = (4, 1 / 16, 1 / 256, 1 / 4096)


def position(lat: str, lon: str) -> Column:
    """Convert latitude and longitude to an array of Cartesian coordinates on the unit sphere."""
    lat_rad, lon_rad = radians(lat), radians(lon)
    return array(cos(lat_rad) * cos(lon_rad), cos(lat_rad) * sin(lon_rad), sin(lat_rad))


def great_circle_distance_km(point_a: str, point_b: str) -> Column:
    """Return the great-circle distance in kilometres between two ``position`` columns."""
    half_chord = _chord_distance(col(point_a), col(point_b)) / 2
    return 2 * EARTH_RADIUS_KM * asin(when(half_chord > 1, 1.0).otherwise(half_chord))


def nearest_km(places_df: DataFrame, sites_df: DataFrame) -> DataFrame:
    """Return the distance ``nearest_km`` from each distinct ``place`` to its nearest ``site``.

    Both columns hold ``position`` values. Each occupied cell inherits the candidate sites of its
    parent cell and prunes those that cannot be the nearest to any point inside it: those further
    from its centre than the nearest site's distance plus the cell diagonal. Each place is then
    compared only with the few candidates left in its finest cell.
    """
    places_df = places_df.select("place").distinct()
    candidates_df = sites_df.select(
        _grid_cell("site", CELL_EDGES[0]).alias("cell"), "site"
    ).distinct()
    for parent_edge, edge in zip(CELL_EDGES, CELL_EDGES[1:]):
        cells_df = places_df.select(
            *alias_columns(
                outer=_grid_cell("place", parent_edge), cell=_grid_cell("place", edge)
            )
        ).distinct()
        centre = array(*((col("cell")[axis] + 0.5) * edge - 2 for axis in range(3)))
        distance = _chord_distance(centre, col("site"))
        candidates_df = (
            cells_df.join(candidates_df.toDF("outer", "site"), "outer")
            .withColumn(
                "excess", distance - F.min(distance).over(Window.partitionBy("cell"))
            )
            .filter(col("excess") <= edge * 3**0.5)
            .select("cell", "site")
        )
    return (
        places_df.withColumn("cell", _grid_cell("place", CELL_EDGES[-1]))
        .join(candidates_df, "cell")
        .groupBy("place")
        .agg(F.min(great_circle_distance_km("place", "site")).alias("nearest_km"))
    )


def _grid_cell(point: str, edge: float) -> Column:
    return array(*(floor((col(point)[axis] + 2) / edge) for axis in range(3)))


def _chord_distance(point_a: Column, point_b: Column) -> Column:
    return sqrt(sum((point_a[axis] - point_b[axis]) ** 2 for axis in range(3)))
