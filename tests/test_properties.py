"""Properties: the longitude wrap and the cleanup are idempotent; masks do not
depend on ring direction, start vertex or a closing vertex; shares are ordered and
bounded; results do not depend on input partitioning; export lines parse back to
the rows they were made from."""

from __future__ import annotations

import datetime as dt
import json
import math
import os

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cropstress import schemas
from cropstress.functions.geo import normalize_longitude
from cropstress.operators import catalog, spatial, warehouse
from cropstress.plans import metric_jobs
from cropstress.sources import export_files
from cropstress.sources.shapes import scan_shapes

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(st.lists(st.floats(min_value=-720, max_value=720, allow_nan=False), min_size=1, max_size=40))
def test_longitude_wrap_is_idempotent(spark, lons):
    df = spark.createDataFrame([(x,) for x in lons], "lon DOUBLE")
    once = df.select(normalize_longitude("lon").alias("a"))
    twice = once.select("a", normalize_longitude("a").alias("b")).collect()
    for r in twice:
        assert -180.0 <= r["a"] < 180.0
        assert r["a"] == r["b"]


history_rows = st.lists(
    st.tuples(
        st.integers(0, 3),                 # day offset of the row's date
        st.integers(-2, 3),                # day offset of its run stamp
        st.sampled_from(["TMAX", "HI33"]),
        st.sampled_from(["", None, "b"]),
        st.floats(-5, 5, allow_nan=False),
    ),
    min_size=1, max_size=25,
)


@SETTINGS
@given(history_rows)
def test_cleanup_is_idempotent_and_keeps_every_key(spark, rows):
    base = dt.date(2023, 1, 10)
    data = [
        (i + 1, dt.datetime.combine(base + dt.timedelta(days=ts), dt.time(6)), base + dt.timedelta(days=d),
         t, "XA", "r", sub, "maize", v)
        for i, (d, ts, t, sub, v) in enumerate(rows)
    ]
    history = spark.createDataFrame(data, schemas.METRIC_HISTORY)
    once = warehouse.keep_latest(history)
    twice = warehouse.keep_latest(once)
    assert sorted(r["id"] for r in once.collect()) == sorted(r["id"] for r in twice.collect())
    keys = schemas.BUSINESS_KEY
    assert once.select(*keys).distinct().count() == history.select(*keys).distinct().count()


def ring_from_angles(cx, cy, radii, angles):
    """A star-shaped ring around (cx, cy), vertices rounded to 0.05 degrees."""
    return [[round((cy + r * math.sin(a)) * 20) / 20, round((cx + r * math.cos(a)) * 20) / 20]
            for r, a in zip(radii, angles)]


rings = st.integers(3, 9).flatmap(lambda n: st.tuples(
    st.lists(st.floats(0.3, 1.5), min_size=n, max_size=n),
    st.lists(st.floats(0, 2 * math.pi), min_size=n, max_size=n, unique=True),
    st.integers(0, n - 1),
))


@SETTINGS
@given(rings)
def test_masks_ignore_direction_start_and_closing_vertex(spark, spec):
    radii, angles, shift = spec
    order = sorted(range(len(angles)), key=lambda i: angles[i])
    ring = ring_from_angles(-100.0, 40.0, [radii[i] for i in order], [angles[i] for i in order])
    variants = {
        "base": ring,
        "reversed": ring[::-1],
        "rotated": ring[shift:] + ring[:shift],
        "closed": ring + [ring[0]],
    }
    entries = [{"location": "US", "sub_location": k, "coordinates": v} for k, v in variants.items()]
    sf = spark.createDataFrame([("crop_regions_US.json", "US", json.dumps(entries))], schemas.SHAPE_FILES)
    crops = spark.createDataFrame([("US", "corn", k, "") for k in variants], schemas.CROP_REGIONS)
    masks = spatial.region_masks(catalog.polygon_lookup(scan_shapes(sf), sf, crops, ["US"]))
    points = {}
    for r in masks.collect():
        points.setdefault(r["sub_location"], set()).add((r["lat"], r["lon"]))
    base = points.get("base", set())
    for k in variants:
        assert points.get(k, set()) == base, k


def test_shares_are_ordered_and_bounded(spark, data_dir):
    heat = metric_jobs.heat_index(spark, os.path.join(data_dir, "sf0.01"))
    bad = heat.where(
        (F.col("hi40") > F.col("hi35")) | (F.col("hi35") > F.col("hi33")) | (F.col("hi33") > 1) | (F.col("hi40") < 0)
    )
    assert bad.count() == 0
    dry = metric_jobs.dry_spell_risk(spark, os.path.join(data_dir, "sf0.01"))
    assert dry.where((F.col("pl40") < 0) | (F.col("pl40") > 1)).count() == 0


def test_results_ignore_partitioning(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = sorted(tuple(r) for r in metric_jobs.frost_risk(spark, root).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        b = sorted(tuple(r) for r in metric_jobs.frost_risk(spark, root).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b


labels = st.text(alphabet=st.sampled_from(list("ab |\"\\'\u00f1\u00cd,;\t")), max_size=8)


@SETTINGS
@given(st.lists(st.tuples(labels, labels, labels, st.one_of(st.none(), st.floats(allow_nan=False,
                                                                                 allow_infinity=False))),
                min_size=1, max_size=12))
def test_export_lines_parse_back_exactly(spark, rows):
    ts, day = dt.datetime(2024, 2, 1, 6), dt.date(2023, 5, 1)
    data = [(ts, day, "TMAX", "XA", a, b, c, v) for a, b, c, v in rows]
    df = spark.createDataFrame(data, schemas.METRIC)
    lines = df.select(export_files.format_line().alias("line"))
    numbered = [("f.csv", i + 2, r["line"]) for i, r in enumerate(lines.collect())]
    header = [("f.csv", 1, export_files.HEADER)]
    parsed, rejected = export_files.parse_lines(spark.createDataFrame(header + numbered, schemas.METRIC_CSV))
    assert rejected.count() == 0
    back = sorted(tuple(r) for r in parsed.select(*schemas.METRIC_COLUMNS).collect())
    assert back == sorted(tuple(r) for r in df.collect())
