"""Region masks: which 0.25-degree lattice points lie strictly inside each ring.

All rings are processed in one plan, by scanline: every edge gives one crossing for each
lattice row that it spans, and the points between a row's sorted crossings are inside.
No point is tested against edges, so the work grows with edges plus points. Crossings are
grouped by (region, row), so a huge ring is not one task's work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cropstress.functions import geo

# The lattice indices of a point. Cells and masks are joined on them: equal points can differ
# in their last digits as doubles, unless the step is a power of two.
CELL = ["lat_bin", "lon_bin"]

# Broadcast a mask only below this many rows (about 40 bytes each).
MASK_BROADCAST_ROWS = 2_000_000


def _lat_values(ring):
    return F.transform(ring, lambda p: p[0])


def _lon_values(ring):
    return F.transform(ring, lambda p: p[1])


def with_bbox(df: DataFrame, ring_col: str = "coordinates") -> DataFrame:
    """Add min_lat, max_lat, min_lon, max_lon over the ring's vertices."""
    r = F.col(ring_col)
    return df.select(
        "*",
        F.array_min(_lat_values(r)).alias("min_lat"),
        F.array_max(_lat_values(r)).alias("max_lat"),
        F.array_min(_lon_values(r)).alias("min_lon"),
        F.array_max(_lon_values(r)).alias("max_lon"),
    )


def polygon_bbox(entries: DataFrame) -> DataFrame:
    """Bounding box of every shape entry with at least one vertex."""
    return with_bbox(entries.where(F.col("n_vertices") > 0)).select(
        "file_name", "ordinal", "min_lat", "max_lat", "min_lon", "max_lon"
    )


def bbox_lattice(entries: DataFrame, step: float = geo.DEFAULT_STEP) -> DataFrame:
    """Candidate lattice points of every entry's bounding box, bounds inclusive."""
    boxes = polygon_bbox(entries)
    return (
        boxes.select("file_name", "ordinal", "min_lon", "max_lon",
                     F.explode(geo.lattice_indices("min_lat", "max_lat", step)).alias("lat_bin"))
        .select("file_name", "ordinal", (F.col("lat_bin") * F.lit(step)).alias("lat"),
                F.explode(geo.lattice_indices("min_lon", "max_lon", step)).alias("lon_bin"))
        .select("file_name", "ordinal", "lat", (F.col("lon_bin") * F.lit(step)).alias("lon"))
    )


def points_in_rings(rings: DataFrame, keys: list[str], ring_col: str = "coordinates",
                    step: float = geo.DEFAULT_STEP) -> DataFrame:
    """Lattice points strictly inside each ring, one row per ``keys`` and point, with their
    lattice indices ``lat_bin`` and ``lon_bin``.

    Even-odd rule on plane coordinates, ring closed implicitly; points on an edge
    or vertex are excluded. Ring direction, start vertex and a repeated closing
    vertex do not matter. Rings with no vertices give no rows.
    """
    in_units = F.transform(ring_col, lambda p: F.array(geo.lattice_units(p[0], step), geo.lattice_units(p[1], step)))
    edges = rings.where(F.size(ring_col) > 0).select(*keys, F.explode(geo.ring_edges(in_units)).alias("edge"))
    rows = geo.between(F.least("edge.alat", "edge.blat"), F.greatest("edge.alat", "edge.blat"))
    crossed = (
        edges.select(*keys, "edge", F.explode(rows).alias("lat_bin"))
        .select(*keys, "lat_bin", geo.crossing(F.col("edge"), F.col("lat_bin")).alias("at"))
        .groupBy(*keys, "lat_bin")
        .agg(F.array_sort(F.collect_list("at.turn")).alias("turns"), F.flatten(F.collect_list("at.on")).alias("on"))
        .where(F.size("turns") > 0)
    )
    # inside from every odd turn up to the one after it
    runs = F.transform(F.sequence(F.lit(0), F.size("turns") - 2, F.lit(2)),
                       lambda i: geo.between(F.get("turns", i), F.get("turns", i + 1) - 1))
    inside = crossed.select(*keys, "lat_bin", F.explode(F.array_except(F.flatten(runs), "on")).alias("lon_bin"))
    return inside.select(
        *keys, (F.col("lat_bin") * F.lit(step)).alias("lat"), (F.col("lon_bin") * F.lit(step)).alias("lon"), *CELL)


def region_masks(lookup: DataFrame, step: float = geo.DEFAULT_STEP) -> DataFrame:
    """Mask points of every region whose looked-up ring is not empty."""
    return points_in_rings(lookup, ["location", "sub_location"], "coordinates", step)


def sized_broadcast(df: DataFrame, bound: int, limit: int = MASK_BROADCAST_ROWS) -> DataFrame:
    """Broadcast ``df`` when its proven row bound is within ``limit``; otherwise
    leave it to a shuffled join."""
    return F.broadcast(df) if bound <= limit else df


def source_point(lat="lat", lon="lon") -> F.Column:
    """True when both coordinates end in .25 or .75, the centres of a 0.5° grid."""
    def odd_quarter(c):
        return F.pmod(F.round(F.col(c) * 4).cast("long"), F.lit(2)) == 1
    return odd_quarter(lat) & odd_quarter(lon)


def region_cell_count(masks: DataFrame) -> DataFrame:
    """Per region: mask points (the divisor of every share) and how many sit on
    0.5-degree cell centres."""
    return masks.groupBy("location", "sub_location").agg(
        F.count(F.lit(1)).alias("n_points"),
        F.count_if(source_point()).cast("long").alias("n_source"),
    )


def region_overlap_cells(masks: DataFrame) -> DataFrame:
    """Lattice points in the masks of two or more regions."""
    return (
        masks.groupBy("lat", "lon").agg(F.count(F.lit(1)).alias("n_regions"))
        .where(F.col("n_regions") >= 2)
    )


def mask_cells(masks: DataFrame) -> DataFrame:
    """Distinct mask points of all regions: the only cells the metrics read."""
    return masks.select(*CELL).distinct()


def on_lattice(rows: DataFrame, step: float = geo.DEFAULT_STEP) -> DataFrame:
    """``rows`` (lat, lon, ...) whose point lies on the lattice, with its indices and with
    coordinates that are equal for equal points."""
    placed = rows.withColumns({"lat_bin": geo.lattice_index("lat", step), "lon_bin": geo.lattice_index("lon", step)})
    return placed.where("lat_bin IS NOT NULL AND lon_bin IS NOT NULL").withColumns(
        {"lat": F.col("lat_bin") * F.lit(step), "lon": F.col("lon_bin") * F.lit(step)})


def cell_region_join(cells: DataFrame, masks: DataFrame) -> DataFrame:
    """Pair cells with every region whose mask holds them, by lattice index; a cell in two
    masks yields two rows."""
    return cells.join(masks.select("location", "sub_location", *CELL), CELL)
