"""Shape and catalogue queries over a folder of input tables, one function per query.

Each function takes a session and the folder holding ``shape_files``,
``crop_regions`` and ``crop_seasons`` (Parquet). Selected countries are XA and XB.
The ``*_SQL`` constants state the same results in plain SQL, for tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cropstress.operators import catalog, spatial
from cropstress.plans import sql_fragments as q
from cropstress.sources import tables
from cropstress.sources.shapes import scan_shapes

COUNTRIES = catalog.DEFAULT_COUNTRIES


def _entries(spark: SparkSession, root: str) -> DataFrame:
    return scan_shapes(tables.read_shapes(spark, root))


def _lookup(spark: SparkSession, root: str) -> DataFrame:
    return catalog.polygon_lookup(_entries(spark, root), tables.read_shapes(spark, root),
                                  tables.read_crop_regions(spark, root), COUNTRIES)


def polygon_scan(spark: SparkSession, root: str) -> DataFrame:
    """One row per entry of every shape document, in file order."""
    return _entries(spark, root)


POLYGON_SCAN_SQL = q.with_ctes(q.ENTRIES) + """
SELECT file_name, country, ordinal, location, sub_location, coordinates,
       coalesce(len(coordinates), 0)::INTEGER AS n_vertices
FROM entries
"""


def polygon_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Each selected crop region's first matching ring."""
    return _lookup(spark, root)


POLYGON_LOOKUP_SQL = q.with_ctes(q.ENTRIES, q.LOOKUP) + "SELECT * FROM lookup"


def polygon_bbox(spark: SparkSession, root: str) -> DataFrame:
    """Bounding box of every ring with vertices."""
    return spatial.polygon_bbox(_entries(spark, root))


POLYGON_BBOX_SQL = q.with_ctes(q.ENTRIES) + """
SELECT file_name, ordinal,
       list_min(list_transform(coordinates, lambda p: p[1])) AS min_lat,
       list_max(list_transform(coordinates, lambda p: p[1])) AS max_lat,
       list_min(list_transform(coordinates, lambda p: p[2])) AS min_lon,
       list_max(list_transform(coordinates, lambda p: p[2])) AS max_lon
FROM entries WHERE len(coordinates) > 0
"""


def bbox_lattice(spark: SparkSession, root: str) -> DataFrame:
    """Candidate 0.25-degree lattice points of every ring's bounding box."""
    return spatial.bbox_lattice(_entries(spark, root))


BBOX_LATTICE_SQL = f"""
WITH boxes AS ({POLYGON_BBOX_SQL})
SELECT file_name, ordinal, a * 0.25::DOUBLE AS lat, b * 0.25::DOUBLE AS lon
FROM boxes,
     range(ceil(min_lat * 4)::BIGINT, floor(max_lat * 4)::BIGINT + 1) ra(a),
     range(ceil(min_lon * 4)::BIGINT, floor(max_lon * 4)::BIGINT + 1) rb(b)
"""


def region_masks(spark: SparkSession, root: str) -> DataFrame:
    """Lattice points strictly inside every selected region's ring."""
    return spatial.region_masks(_lookup(spark, root)).drop(*spatial.CELL)


REGION_MASKS_SQL = q.with_ctes(q.ENTRIES, q.LOOKUP, q.MASKS) + "SELECT * FROM masks"


def region_cell_count(spark: SparkSession, root: str) -> DataFrame:
    """Lattice points per region and how many sit on 0.5-degree cell centres."""
    return spatial.region_cell_count(spatial.region_masks(_lookup(spark, root)))


REGION_CELL_COUNT_SQL = q.with_ctes(q.ENTRIES, q.LOOKUP, q.MASKS) + """
SELECT location, sub_location, count(*) AS n_points,
       count(*) FILTER (WHERE ((lat * 4)::BIGINT % 2 <> 0) AND ((lon * 4)::BIGINT % 2 <> 0)) AS n_source
FROM masks GROUP BY location, sub_location
"""


def region_overlap_cells(spark: SparkSession, root: str) -> DataFrame:
    """Lattice points claimed by more than one region."""
    return spatial.region_overlap_cells(spatial.region_masks(_lookup(spark, root)))


REGION_OVERLAP_CELLS_SQL = q.with_ctes(q.ENTRIES, q.LOOKUP, q.MASKS) + """
SELECT lat, lon, count(*) AS n_regions FROM masks GROUP BY lat, lon HAVING count(*) >= 2
"""


def crop_region_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Distinct catalogue rows of the selected countries with their crop's season."""
    return catalog.crop_region_catalog(tables.read_crop_regions(spark, root),
                                       tables.read_crop_seasons(spark, root), COUNTRIES)


CROP_REGION_CATALOG_SQL = """
SELECT c.location, c.sub_location, c.sub_sub_location, c.crop, s.start_month, s.end_month
FROM (SELECT DISTINCT location, sub_location, sub_sub_location, crop FROM crop_regions
      WHERE location IN ('XA', 'XB')) c
LEFT JOIN crop_seasons s ON s.crop = c.crop
"""


def polygon_validation(spark: SparkSession, root: str) -> DataFrame:
    """Per shape entry: problems that drop or distort a region."""
    return catalog.polygon_validation(_entries(spark, root))


POLYGON_VALIDATION_SQL = q.with_ctes(q.ENTRIES, q.mask_ctes("entries", ["file_name", "ordinal"], "entry_points")) + r"""
SELECT e.file_name, e.ordinal, e.location, e.sub_location,
       coalesce(len(e.coordinates), 0)::INTEGER AS n_vertices,
       CASE WHEN coalesce(len(e.coordinates), 0) >= 2 THEN e.coordinates[1] = e.coordinates[len(e.coordinates)]
            ELSE false END AS closed,
       (e.location IS NULL OR e.location <> e.country) AS "foreign",
       EXISTS (SELECT 1 FROM entries e2 WHERE e2.file_name = e.file_name AND e2.ordinal < e.ordinal
               AND e2.location = e.location AND e2.sub_location = e.sub_location) AS shadowed,
       coalesce(regexp_matches(e.sub_location, '^\s|\s$'), false) AS untrimmed,
       (SELECT count(*) FROM entry_points p WHERE p.file_name = e.file_name AND p.ordinal = e.ordinal) AS n_points
FROM entries e
"""


def catalog_validation(spark: SparkSession, root: str) -> DataFrame:
    """Per distinct catalogue row: copies, selection, season and shape status."""
    shapes = tables.read_shapes(spark, root)
    return catalog.catalog_validation(
        tables.read_crop_regions(spark, root), tables.read_crop_seasons(spark, root), shapes,
        scan_shapes(shapes), COUNTRIES,
    )


CATALOG_VALIDATION_SQL = q.with_ctes(q.ENTRIES, """
firsts AS (
  SELECT file_name, location, sub_location, min(ordinal) AS ordinal
  FROM entries WHERE location IS NOT NULL AND sub_location IS NOT NULL
  GROUP BY file_name, location, sub_location
),
matched AS (
  SELECT f.file_name, f.location, f.sub_location, f.ordinal, e.coordinates
  FROM firsts f JOIN entries e ON e.file_name = f.file_name AND e.ordinal = f.ordinal
)""", q.mask_ctes("matched", ["file_name", "location", "sub_location"], "matched_points")) + """,
catalog_rows AS (
  SELECT location, crop, sub_location, sub_sub_location, count(*) AS copies FROM crop_regions GROUP BY ALL
)
SELECT r.location, r.crop, r.sub_location, r.sub_sub_location, r.copies,
       r.location IN ('XA', 'XB') AS selected,
       EXISTS (SELECT 1 FROM crop_seasons s WHERE s.crop = r.crop) AS has_season,
       CASE WHEN NOT EXISTS (SELECT 1 FROM shape_files f WHERE f.file_name = 'crop_regions_' || r.location || '.json')
              THEN 'no_file'
            WHEN m.ordinal IS NULL THEN 'no_entry'
            WHEN coalesce(len(m.coordinates), 0) = 0 THEN 'no_coordinates'
            WHEN NOT EXISTS (SELECT 1 FROM matched_points p WHERE p.file_name = m.file_name
                             AND p.location = m.location AND p.sub_location = m.sub_location) THEN 'no_points'
            ELSE 'ok' END AS shape_status
FROM catalog_rows r
LEFT JOIN matched m ON m.file_name = 'crop_regions_' || r.location || '.json'
                   AND m.location = r.location AND m.sub_location = r.sub_location
"""
