"""Masks on lattices of several steps, and grid scans that read only the cells near regions."""

from __future__ import annotations

import datetime as dt
import json
import random
import struct
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from cropstress.functions import curve
from cropstress.operators import metrics, spatial
from cropstress.plans import grid_jobs, regional
from cropstress.schemas import CROP_REGIONS, GRID_OBS, SHAPE_FILES

SQUARE = [[38, -100], [38, -99], [39, -99], [39, -100]]
TRIANGLE = [[38, -100], [38, -99], [39, -100]]
DAY = dt.datetime(2023, 7, 1)


def regions(spark, rings, step=0.25):
    entries = [{"location": "XA", "sub_location": name, "coordinates": ring} for name, ring in rings.items()]
    shapes = spark.createDataFrame([("crop_regions_XA.json", "XA", json.dumps(entries))], SHAPE_FILES)
    crops = spark.createDataFrame([("XA", "corn", name, "") for name in rings], CROP_REGIONS)
    return regional.build_regions(shapes, crops, ["XA"], step)


# by hand: a square of n steps holds (n-1)^2 points, the triangle those with x + y < n
@pytest.mark.parametrize("step,square,triangle", [(0.25, 9, 3), (0.1, 81, 36), (0.2, 16, 6)])
def test_cells_join_on_lattices_of_any_step(spark, step, square, triangle):
    made = regions(spark, {"square": SQUARE, "triangle": TRIANGLE}, step)
    assert {r.sub_location: r.n_points for r in made.counts.collect()} == {"square": square, "triangle": triangle}
    n = round(1 / step)
    cells = [(38 + i * step, -100 + j * step + 360 * (j % 2)) for i in range(n + 1) for j in range(n + 1)]
    cells += [(38 + step / 2, -99.5), (38.5, -99.5 + step / 3)]  # off the lattice
    single = lambda x: struct.unpack("f", struct.pack("f", x))[0]
    for stored in (float, single):
        rows = [("tmax", DAY, stored(lat), stored(lon), 36.0, "f", DAY) for lat, lon in cells]
        stats = regional.region_stats(spark.createDataFrame(rows, GRID_OBS), made, 2023, ["tmax"])
        heat = {r.sub_location: (r.tmax_mean, r.hi35, r.hi40) for r in metrics.heat_index(stats).collect()}
        assert heat == {"square": (36.0, 1.0, 0.0), "triangle": (36.0, 1.0, 0.0)}


def strictly_inside(ring, y, x):
    """Even-odd rule in exact arithmetic, without points on the ring."""
    inside = False
    for (ay, ax), (by, bx) in zip(ring, ring[1:] + ring[:1]):
        side = (bx - ax) * (y - ay) - (by - ay) * (x - ax)
        if side == 0 and min(ay, by) <= y <= max(ay, by) and min(ax, bx) <= x <= max(ax, bx):
            return False
        if (ay > y) != (by > y) and (side > 0) == (by > ay):
            inside = not inside
    return inside


def test_scanline_masks_match_testing_every_point(spark):
    rng = random.Random(9)
    # vertices on the lattice, between its points, and rings that cross themselves
    rings = {f"r{i}": [[rng.choice([rng.randrange(9) / 4, rng.random() * 2]), rng.choice([rng.randrange(9) / 4, rng.random() * 2])]
                       for _ in range(rng.randrange(3, 9))] for i in range(60)}
    masks = regions(spark, rings).masks.collect()
    for name, ring in rings.items():
        exact = [(Fraction(y), Fraction(x)) for y, x in ring]
        want = {(a / 4, b / 4) for a in range(9) for b in range(9) if strictly_inside(exact, Fraction(a, 4), Fraction(b, 4))}
        assert {(r.lat, r.lon) for r in masks if r.sub_location == name} == want, ring


def scanned_rows(df) -> int:
    """Rows that the table scan of ``df`` hands on once it has run."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().get("numOutputRows").get().value()


def test_regions_far_apart_read_only_their_own_pages(spark, tmp_path):
    days = spark.range(40).select(F.date_add(F.lit(dt.date(2023, 1, 1)), F.col("id").cast("int")).alias("date"))
    lat = spark.range(-29, 30).select((F.col("id") * 3 + 0.25).alias("lat"))
    lon = spark.range(-59, 60).select((F.col("id") * 3 + 0.25).alias("lon"))
    world = days.join(lat).join(lon).select(
        F.lit("tmax").alias("variable"), "date", "lat", "lon", F.lit(30.0).alias("value"),
        F.lit(DAY).alias("issued_at"), F.lit("f").alias("file_name"))
    spark.sql(f"CREATE DATABASE IF NOT EXISTS far_test LOCATION '{tmp_path}/far'")
    landed = grid_jobs.write_landed_table(world.repartition(1), "far_test.landed", f"{tmp_path}/landed", 1)
    box = lambda y, x: [[y, x], [y, x + 4], [y + 4, x + 4], [y + 4, x]]
    made = regions(spark, {"north west": box(38, -100), "south east": box(-30, 140)})
    assert len(made.areas) > 1 and all(a.north - a.south <= 8 for a in made.areas)
    near = landed.where(curve.on_curve(made.areas)).select("curve", "lat", "lon")
    total = world.count()
    assert "PushedFilters" in near._jdf.queryExecution().executedPlan().toString()
    assert 0 < scanned_rows(near) <= total / 4
    # one box around both holds nearly half of the world's cells
    both = landed.where(F.col("lat").between(-30, 42) & F.col("lon").between(-100, 144)).count()
    assert both > total / 4
    stats = regional.region_stats(None, made, 2023, ["tmax"], landed=landed)
    assert stats.groupBy("sub_location").count().collect() and stats.where("mean_value != 30").isEmpty()
    assert stats.count() == 80
    spark.sql("DROP TABLE far_test.landed")


def test_areas_hold_every_point_and_stay_few(spark):
    rng = random.Random(4)
    points = [(rng.randrange(-359, 360) / 4, rng.randrange(-720, 720) / 4) for _ in range(500)]
    table = spark.createDataFrame(points, "lat double, lon double")
    found = curve.areas(table)
    assert len(found) == curve.MOST_AREAS and sum(a.points for a in found) == len(points)
    numbered = table.select("lat", "lon", curve.curve_number().alias("curve"))
    assert numbered.where(curve.on_curve(found) & curve.in_boxes(found)).count() == len(points)
    assert numbered.select("curve").distinct().count() == len(set(points))
    assert curve.areas(table.limit(0)) == [] and table.where(curve.in_boxes([])).isEmpty()
