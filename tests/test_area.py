"""True areas of grid cells in regions, and metrics weighted by them."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from cropstress.operators import area, metrics, spatial

CONCAVE = [[38.1, -100.2], [38.1, -98.7], [39.4, -98.7], [38.6, -99.5], [39.9, -100.4]]
CROSSING = [[10.0, 10.0], [12.3, 13.1], [10.1, 12.9], [12.2, 9.8], [11.0, 14.0]]
CLOSED_BOW = [[-1.0, -1.0], [1.0, 1.0], [1.0, -1.0], [-1.0, 1.0], [-1.0, -1.0]]


def lookup(spark, rings):
    return spark.createDataFrame([("XA", name, ring) for name, ring in rings.items()],
                                 "location string, sub_location string, coordinates array<array<double>>")


def squares_of(spark, ring, size):
    return {(r.row, r.column): r.area for r in area.square_areas(lookup(spark, {"r": ring}), size).collect()}


def sampled(ring, row, column, size, points=400):
    """The area from a fine raster of the square, by the even-odd rule."""
    middle = (np.arange(points) + 0.5) / points * size
    lat, lon = np.meshgrid(row * size + middle, column * size + middle, indexing="ij")
    inside = np.zeros(lat.shape, bool)
    for (alat, alon), (blat, blon) in zip(ring, ring[1:] + ring[:1]):
        if alat != blat:
            inside ^= ((alat > lat) != (blat > lat)) & (lon < alon + (lat - alat) * (blon - alon) / (blat - alat))
    return (np.cos(np.radians(lat)) * inside).mean() * size**2


@pytest.mark.parametrize("ring", [CONCAVE, CROSSING, CLOSED_BOW], ids=["concave", "crossing", "bow"])
def test_squares_equal_a_fine_raster(spark, ring):
    size = 0.5
    got = squares_of(spark, ring, size)
    lats, lons = zip(*ring)
    for row in range(math.floor(min(lats) / size), math.ceil(max(lats) / size)):
        for column in range(math.floor(min(lons) / size), math.ceil(max(lons) / size)):
            assert got.get((row, column), 0.0) == pytest.approx(sampled(ring, row, column, size), abs=2e-3 * size**2)


def test_whole_squares_and_smaller_ones(spark):
    box = [[40.0, 5.0], [40.0, 7.0], [41.0, 7.0], [41.0, 5.0]]
    one = math.degrees(math.sin(math.radians(40.5)) - math.sin(math.radians(40))) * 0.5
    got = squares_of(spark, box, 0.5)
    assert got[80, 10] == pytest.approx(one, rel=1e-12) and sum(v > 1e-9 for v in got.values()) == 8
    for ring in (CONCAVE, CROSSING):
        coarse, fine = squares_of(spark, ring, 0.5), squares_of(spark, ring, 0.25)
        for (row, column), value in coarse.items():
            parts = [fine.get((2 * row + i, 2 * column + j), 0.0) for i in (0, 1) for j in (0, 1)]
            assert sum(parts) == pytest.approx(value, abs=1e-12)


def test_border_cells_count_in_part(spark):
    # one whole cell, and the western half of its neighbour
    squares = area.square_areas(lookup(spark, {"r": [[40.0, 5.0], [40.5, 5.0], [40.5, 5.75], [40.0, 5.75]]}), 0.25)
    weights, totals = area.cell_weights(squares, 0.25), squares.groupBy(*metrics.REGION).agg(F.sum("area").alias("area"))
    day = dt.date(2020, 1, 1)
    rows = [("tmax", day, 40.25, 5.25, 30.0), ("tmax", day, 40.25, 5.75, 36.0), ("tmin", day, 40.25, 5.25, -1.0)]
    cells = spatial.on_lattice(spark.createDataFrame(rows, "variable string, date date, lat double, lon double, reading double"))
    cells = cells.withColumns({"sum_dry": F.lit(None).cast("double"), "sum_flood": F.lit(None).cast("double")})
    got = {r.type: (r.value, r.covered) for r in area.area_weighted_metrics(cells, weights, totals).collect()}
    whole, part = pytest.approx(1.0), pytest.approx(2 / 3)
    assert got == {"TMAX": (pytest.approx(32.0), whole), "HI33": (pytest.approx(1 / 3), whole), "HI35": (pytest.approx(1 / 3), whole),
                   "HI40": (0.0, whole), "TMIN": (-1.0, part), "FRI0": (1.0, part)}


def test_a_finer_grid_with_the_same_values_changes_nothing(spark, data_dir):
    from cropstress.plans import climate_jobs, regional
    from cropstress.sources import tables

    root = f"{data_dir}/sf0.001"
    grid = tables.read_grid(spark, root).where("time >= '2022-11-01' AND time < '2023-02-01'")
    quarters = F.explode(F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b")) for a in (-0.125, 0.125) for b in (-0.125, 0.125)]))
    split = grid.withColumn("q", quarters).withColumns({"lat": F.col("lat") + F.col("q.a"), "lon": F.col("lon") + F.col("q.b")}).drop("q")
    found = []
    for rows, spacing in ((grid, 0.5), (split, 0.25)):
        regions, totals = regional.build_weighted_regions(
            tables.read_shapes(spark, root), tables.read_crop_regions(spark, root), climate_jobs.COUNTRIES, spacing)
        result = area.area_weighted_metrics(regional.region_cells(rows, regions, 2023), regions.masks, totals)
        found.append({tuple(r)[:4]: tuple(r)[4:] for r in result.collect()})
    assert found[0].keys() == found[1].keys() and found[0]
    for key, values in found[0].items():
        assert found[1][key] == pytest.approx(values, abs=1e-9)
        assert values[1] <= 1
