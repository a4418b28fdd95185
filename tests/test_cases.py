"""Hand-sized cases: longitude wrap, masks, one day of metrics, windows, the year
boundary, cleanup, consolidation, gaps and export round trips.

All inputs are small rows built here; values are chosen so every expected number
can be worked out by hand.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from cropstress import schemas
from cropstress.functions.geo import normalize_longitude
from cropstress.operators import catalog, observations, spatial, timeseries, warehouse
from cropstress.plans import regional
from cropstress.sources import export_files
from cropstress.sources.shapes import scan_shapes

SQUARE = [[38, -100], [38, -99], [39, -99], [39, -100]]
NAN = float("nan")


def shapes_df(spark, entries, country="US"):
    body = json.dumps(entries)
    return spark.createDataFrame([(f"crop_regions_{country}.json", country, body)], schemas.SHAPE_FILES)


def entry(name, ring, location="US"):
    e = {"location": location, "sub_location": name}
    if ring is not None:
        e["coordinates"] = ring
    return e


def crops_df(spark, rows):
    return spark.createDataFrame(rows, schemas.CROP_REGIONS)


def seasons_df(spark):
    return spark.createDataFrame([("corn", 10, 9)], schemas.CROP_SEASONS)


def grid_df(spark, rows):
    """rows: (variable, day, lat, lon, value[, issued_at, file_name])."""
    out = []
    for r in rows:
        variable, day, lat, lon, value = r[:5]
        issued = r[5] if len(r) > 5 else dt.datetime.combine(day, dt.time(8)) + dt.timedelta(days=1)
        name = r[6] if len(r) > 6 else f"{variable}.{day:%Y%m%d}.nc"
        out.append((variable, dt.datetime.combine(day, dt.time()), float(lat), float(lon),
                    None if value is None else float(value), name, issued))
    return spark.createDataFrame(out, schemas.GRID_OBS)


def masks_for(spark, rings):
    entries = [entry(name, ring) for name, ring in rings]
    sf = shapes_df(spark, entries)
    crops = crops_df(spark, [("US", "corn", name, "") for name, _ in rings])
    lookup = catalog.polygon_lookup(scan_shapes(sf), sf, crops, ["US"])
    return spatial.region_masks(lookup)


# -- longitude ---------------------------------------------------------------

def test_normalize_longitude(spark):
    values = [0.25, 179.75, 180.0, 260.25, 359.75, -99.75]
    expected = [0.25, 179.75, -180.0, -99.75, -0.25, -99.75]
    df = spark.createDataFrame([(v,) for v in values], "lon DOUBLE")
    got = [r[0] for r in df.select(normalize_longitude("lon")).collect()]
    assert got == expected


# -- masks ---------------------------------------------------------------------

@pytest.mark.parametrize("name,ring,candidates,inside,source", [
    ("square", SQUARE, 25, 9, 4),
    ("closed", SQUARE + [SQUARE[0]], 25, 9, 4),
    ("triangle", [[38, -100], [38, -99], [39, -100]], 25, 3, 1),
    ("concave", [[38, -100], [38, -99], [38.5, -99], [38.5, -99.5], [39, -99.5], [39, -100]], 25, 5, 3),
    ("sliver", [[38.05, -99.95], [38.05, -99.8], [38.2, -99.8]], 0, 0, 0),
])
def test_masks(spark, name, ring, candidates, inside, source):
    sf = shapes_df(spark, [entry(name, ring)])
    assert spatial.bbox_lattice(scan_shapes(sf)).count() == candidates
    masks = masks_for(spark, [(name, ring)])
    counts = spatial.region_cell_count(masks).collect()
    if inside == 0:
        assert counts == []
    else:
        assert (counts[0]["n_points"], counts[0]["n_source"]) == (inside, source)


def test_empty_ring_gives_no_mask(spark):
    masks = masks_for(spark, [("empty", None)])
    assert masks.count() == 0


def test_first_matching_entry_wins(spark):
    sf = shapes_df(spark, [entry("A", SQUARE), entry("A", [[0, 0], [0, 1], [1, 1], [1, 0]])])
    crops = crops_df(spark, [("US", "corn", "A", "")])
    lookup = catalog.polygon_lookup(scan_shapes(sf), sf, crops, ["US"]).collect()
    assert lookup[0]["ordinal"] == 0
    assert lookup[0]["coordinates"][0] == [38.0, -100.0]


def test_missing_shape_document_fails(spark):
    sf = shapes_df(spark, [entry("A", SQUARE)], country="US")
    crops = crops_df(spark, [("ZZ", "corn", "A", "")])
    with pytest.raises(Exception, match="no shape document"):
        catalog.polygon_lookup(scan_shapes(sf), sf, crops, ["ZZ"]).collect()
    with pytest.raises(Exception, match="no shape document"):
        regional.build_regions(sf, crops, ["US", "ZZ"])


def test_landing_keeps_the_latest_issue(spark):
    day, early, late = dt.date(2023, 5, 1), dt.datetime(2023, 5, 2), dt.datetime(2023, 5, 20)
    grid = grid_df(spark, [
        ("tmax", day, 1.25, 0.25, 9, early, "a"), ("tmax", day, 1.25, 0.25, 5, late, "a.r1"),  # a correction
        ("tmax", day, 1.25, 0.75, 3, late, "b"), ("tmax", day, 1.25, 0.75, 4, late, "a"),      # a tie
        ("tmax", day, 1.25, 1.25, NAN, late, "b"), ("tmax", day, 1.25, 1.25, 2, late, "a"),    # missing loses a tie
        ("tmax", day, 1.25, 1.75, 2, early, "a"), ("tmax", day, 1.25, 1.75, NAN, late, "b"),   # but a later issue wins
        ("tmax", day, 1.25, 359.75, 7, early, "a"), ("tmax", day, 1.25, 359.75, 7, early, "a"),  # repeated
    ])
    got = {r["lon"]: (r["value"], r["file_name"]) for r in observations.land_grid(grid).collect()}
    assert got == {0.25: (5.0, "a.r1"), 0.75: (4.0, "a"), 1.25: (2.0, "a"), 1.75: (None, "b"), -0.25: (7.0, "a")}


def test_malformed_shape_document_fails(spark):
    sf = spark.createDataFrame([("crop_regions_US.json", "US", '{"location": "US"}')], schemas.SHAPE_FILES)
    with pytest.raises(Exception, match="malformed shape document: crop_regions_US.json"):
        scan_shapes(sf).collect()


# -- one day in the square -------------------------------------------------------

DAY = dt.date(1996, 7, 1)
CELLS = [  # lat, lon, tmax, tmin, precip
    (38.25, 260.25, 33, -1, -2),
    (38.25, 260.75, 35, 0, 4),
    (38.75, 260.25, 41, 5, 8),
    (38.75, 260.75, None, None, NAN),
    (38.25, 80.25, 99, -99, 99),  # outside the square: catches a wrong longitude wrap
]


def one_day_inputs(spark):
    rows = []
    for lat, lon, tmax, tmin, precip in CELLS:
        rows += [("tmax", DAY, lat, lon, tmax), ("tmin", DAY, lat, lon, tmin), ("precip", DAY, lat, lon, precip)]
    grid = grid_df(spark, rows)
    sf = shapes_df(spark, [entry("square", SQUARE)])
    crops = crops_df(spark, [("US", "corn", "square", "")])
    return grid, sf, crops


def test_one_day_metrics(spark):
    grid, sf, crops = one_day_inputs(spark)
    run = regional.regional_weather_metrics(grid, sf, crops, seasons_df(spark), 1996, "1997-01-10 06:00:00",
                                            ["US"])
    got = {r["type"]: r["value"] for r in run.metrics.collect()}
    expected = {"TMAX": 27.25, "HI33": 2 / 9, "HI35": 1 / 9, "HI40": 1 / 9, "TMIN": 1.0, "FRI0": 1 / 9,
                "PRCP": 3.0, "PL40": 0.0, "PG100": 0.0}
    assert got.keys() == expected.keys()
    for k, v in expected.items():
        assert got[k] == pytest.approx(v), k


def test_one_day_observed_shares(spark):
    grid, sf, crops = one_day_inputs(spark)
    regions = regional.build_regions(sf, crops, ["US"])
    stats = regional.region_stats(grid, regions, 1996)
    row = metric_row(stats)
    assert (row["hi33"], row["hi35"], row["hi40"], row["fri0"]) == (0.5, 0.25, 0.25, 0.25)
    assert (row["pl40"], row["pg100"]) == (0.0, 0.0)


def metric_row(stats):
    from cropstress.operators import metrics
    return metrics.stress_share_observed(stats).collect()[0]


def test_one_day_skip_missing_means(spark):
    from cropstress.operators import metrics
    grid, sf, crops = one_day_inputs(spark)
    regions = regional.build_regions(sf, crops, ["US"])
    rows = metrics.daily_mean_skip_missing(regional.region_stats(grid, regions, 1996)).collect()
    got = {r["variable"]: (r["mean_value"], r["n_values"]) for r in rows}
    assert got["tmax"] == (pytest.approx(109 / 3), 3)
    assert got["tmin"] == (pytest.approx(4 / 3), 3)
    assert got["precip"] == (pytest.approx(4.0), 3)


# -- rolling windows -----------------------------------------------------------------

def rolling_input(spark):
    days = [d for d in range(1, 13) if d != 7]
    rows = [("precip", dt.date(1996, 1, d), 38.25, -99.75, float(d)) for d in days]
    return timeseries.precip_cells(observations.land_grid(grid_df(spark, rows)))


def test_rolling_sum_by_days(spark):
    out = timeseries.rolling_sum_days(rolling_input(spark), 5, 5).orderBy("date").collect()
    got = {r["date"].day: r["roll_sum"] for r in out}
    assert got == {1: None, 2: None, 3: None, 4: None, 5: 15, 6: 20, 8: None, 9: None, 10: None, 11: None,
                   12: 50}


def test_rolling_sum_by_rows(spark):
    out = timeseries.rolling_sum_rows(rolling_input(spark), 5, 5).orderBy("date").collect()
    got = {r["date"].day: r["roll_sum"] for r in out}
    assert got == {1: None, 2: None, 3: None, 4: None, 5: 15, 6: 20, 8: 26, 9: 32, 10: 38, 11: 44, 12: 50}


# -- the year boundary ------------------------------------------------------------------

@pytest.mark.parametrize("rain,first,pl40,pg100", [
    (0.75, dt.date(1995, 11, 23), 4 / 9, 0.0),
    (0.75, dt.date(1995, 11, 24), 0.0, 0.0),
    (1.0, dt.date(1995, 11, 23), 0.0, 0.0),
    (10.0, dt.date(1995, 11, 23), 0.0, 0.0),
    (10.25, dt.date(1995, 11, 23), 0.0, 4 / 9),
])
def test_year_boundary(spark, rain, first, pl40, pg100):
    rows = []
    day = first
    while day <= dt.date(1996, 1, 1):
        for lat in (38.25, 38.75):
            for lon in (260.25, 260.75):
                rows.append(("precip", day, lat, lon, rain))
        day += dt.timedelta(days=1)
    grid = grid_df(spark, rows)
    sf = shapes_df(spark, [entry("square", SQUARE)])
    crops = crops_df(spark, [("US", "corn", "square", "")])
    regions = regional.build_regions(sf, crops, ["US"])
    from cropstress.operators import metrics
    stats = regional.region_stats(grid, regions, 1996, ["precip"])
    dry = metrics.dry_spell_risk(stats).collect()
    flood = metrics.flood_risk(stats).collect()
    assert len(dry) == 1 and dry[0]["date"] == dt.date(1996, 1, 1)
    assert dry[0]["pl40"] == pytest.approx(pl40)
    assert flood[0]["pg100"] == pytest.approx(pg100)


# -- gaps ----------------------------------------------------------------------------------

def test_missing_day_fails_the_job(spark):
    rows = [("tmax", dt.date(1996, 1, d), 38.25, 260.25, 20.0) for d in (1, 2, 4)]
    sf = shapes_df(spark, [entry("square", SQUARE)])
    crops = crops_df(spark, [("US", "corn", "square", "")])
    run = regional.regional_weather_metrics(grid_df(spark, rows), sf, crops, seasons_df(spark), 1996,
                                            "1997-01-10 06:00:00", ["US"])
    with pytest.raises(Exception, match="missing day"):
        run.metrics.collect()


def test_missing_day_filled_on_request(spark):
    rows = [("tmax", dt.date(1996, 1, d), 38.25, 260.25, 41.0) for d in (1, 2, 4)]
    sf = shapes_df(spark, [entry("square", SQUARE)])
    crops = crops_df(spark, [("US", "corn", "square", "")])
    run = regional.measures(grid_df(spark, rows), sf, crops, seasons_df(spark), 1996, "1997-01-10 06:00:00",
                            ["US"], ["tmax"], on_gap="fill")
    got = {(r["date"].day, r["type"]): r["value"] for r in run.metrics.collect()}
    assert got[(3, "TMAX")] is None and got[(3, "HI33")] == 0.0
    assert got[(4, "TMAX")] == 41.0 and got[(4, "HI40")] == pytest.approx(1 / 9)


def test_date_spine_fills_zero(spark):
    joined = spark.createDataFrame(
        [("US", "square", "tmax", dt.date(1996, 1, d)) for d in (1, 2, 2, 4)],
        "location STRING, sub_location STRING, variable STRING, date DATE")
    got = {r["date"].day: r["n_rows"] for r in timeseries.date_spine_fill(joined).collect()}
    assert got == {1: 1, 2: 2, 3: 0, 4: 1}


# -- overlapping regions --------------------------------------------------------------------

def test_shared_cell_counts_in_both_regions(spark):
    other = [[38.5, -100], [38.5, -99], [39.5, -99], [39.5, -100]]
    masks = masks_for(spark, [("a", SQUARE), ("b", other)])
    obs = spark.createDataFrame([("tmax", DAY, 38.75, -99.75, 30.0)],
                                "variable STRING, date DATE, lat DOUBLE, lon DOUBLE, value DOUBLE")
    joined = spatial.cell_region_join(spatial.on_lattice(obs), masks).collect()
    assert sorted(r["sub_location"] for r in joined) == ["a", "b"]
    overlap = spatial.region_overlap_cells(masks).where((F.col("lat") == 38.75) & (F.col("lon") == -99.75))
    assert overlap.collect()[0]["n_regions"] == 2


# -- cleanup ----------------------------------------------------------------------------------

def history_df(spark, rows):
    return spark.createDataFrame(rows, schemas.METRIC_HISTORY)


def cleanup_rows():
    t = dt.datetime
    d = dt.date
    base = ("TMAX", "US", "square", "", "corn", 1.0)
    return [
        (1, t(1996, 1, 5, 6), d(1996, 1, 1), *base),
        (2, t(1996, 1, 4, 6), d(1996, 1, 1), *base),
        (3, t(1996, 1, 5, 6), d(1996, 1, 9), *base),
        (4, t(1996, 1, 9, 6), d(1996, 1, 9), *base),
        (5, t(1996, 1, 10, 6), d(1996, 1, 9), *base),
    ]


def test_keep_latest(spark):
    kept = warehouse.keep_latest(history_df(spark, cleanup_rows()))
    assert sorted(r["id"] for r in kept.collect()) == [2, 3, 5]


def test_keep_latest_nulls_form_one_key(spark):
    t, d = dt.datetime(1996, 1, 5, 6), dt.date(1996, 1, 1)
    rows = [(1, t, d, "TMAX", "US", "sq", None, "corn", 1.0), (2, t, d, "TMAX", "US", "sq", None, "corn", 2.0)]
    kept = warehouse.keep_latest(history_df(spark, rows))
    assert [r["id"] for r in kept.collect()] == [2]


def test_consolidate_duplicates(spark):
    t, d = dt.datetime(1996, 1, 5, 6), dt.date(1996, 1, 1)
    rows = [
        (1, t, d, "TMAX", "US", "sq", "", "corn", 1.0),
        (2, t, d, "TMAX", "US", "sq", "", "corn", 3.0),
        (3, t, d, "TMAX", "US", "sq", None, "corn", 5.0),
    ]
    out = warehouse.consolidate_duplicates(history_df(spark, rows)).collect()
    assert [(r["sub_sub_location"], r["value"]) for r in out] == [("", 2.0)]


# -- export files ----------------------------------------------------------------------------

def test_export_round_trip(spark, tmp_out):
    t, d = dt.datetime(1997, 1, 10, 6), dt.date(1996, 7, 1)
    rows = [
        (t, d, "TMAX", "US", "square", "", "corn", 27.25),
        (t, d, "HI33", "US", 'a|b "c"', "", "corn", 2 / 9),
        (t, d, "HI35", "US", "Ñandú Plains", " x ", "corn", None),
        (t, d, "HI40", "US", '"', "|", "corn", 1e-300),
    ]
    df = spark.createDataFrame(rows, schemas.METRIC)
    export_files.write_export_file(export_files.export_lines(df), tmp_out)
    lines = export_files.read_export_files(spark, tmp_out)
    assert lines.where("line_no = 1").collect()[0]["line"] == export_files.HEADER
    parsed, rejected = export_files.parse_lines(lines)
    assert rejected.count() == 0
    back = sorted(tuple(r) for r in parsed.select(*schemas.METRIC_COLUMNS).collect())
    assert back == sorted(tuple(r) for r in df.collect())


def test_parse_rejects_malformed_lines(spark):
    lines = [
        "ts|date|type|location|sub_location|sub_sub_location|crop|value",
        "2024-02-01 06:00:00|2023-01-01|TMAX|XA|Dry Fork||maize|1.5\r",
        "",
        '2024-02-01 06:00:00|2023-01-01|TMAX|XA|"open||maize|1.5',
        "2024-02-01 06:00:00|2023-01-01|TMAX|XA|Dry Fork||maize",
        "2024-02-31 06:00:00|2023-01-01|TMAX|XA|Dry Fork||maize|1",
        "2024-02-01 06:00:00|2023-1-01|TMAX|XA|Dry Fork||maize|1",
        "2024-02-01 06:00:00|2023-01-01|TMAX|XA|Dry Fork||maize|1.",
        '2024-02-01 06:00:00|2023-01-02|TMAX|XA|"a|""b"""||maize|',
    ]
    df = spark.createDataFrame([("f.csv", i + 1, line) for i, line in enumerate(lines)], schemas.METRIC_CSV)
    rows, rejected = export_files.parse_lines(df)
    got = sorted((r["line_no"], r["sub_location"], r["value"]) for r in rows.collect())
    assert got == [(2, "Dry Fork", 1.5), (9, 'a|"b"', None)]
    assert sorted(r["line_no"] for r in rejected.collect()) == [4, 5, 6, 7, 8]


def test_metrics_from_landed_table_equal_metrics_from_raw_grid(spark, data_dir, tmp_out):
    import os

    from cropstress.plans import grid_jobs
    from cropstress.sources import tables

    root = os.path.join(data_dir, "sf0.001")
    inputs = (tables.read_grid(spark, root), tables.read_shapes(spark, root),
              tables.read_crop_regions(spark, root), tables.read_crop_seasons(spark, root))
    grid_jobs.write_landed(observations.land_grid(inputs[0]), tmp_out)
    landed = spark.read.parquet(tmp_out)
    raw = regional.regional_weather_metrics(*inputs, 2023, "2024-02-01 06:00:00").metrics
    again = regional.regional_weather_metrics(*inputs, 2023, "2024-02-01 06:00:00", landed=landed).metrics
    assert_same_metrics(raw, again)
    assert "Window [row_number()" not in again._jdf.queryExecution().executedPlan().toString()


def test_bucketed_landed_table_needs_no_grid_shuffle(spark, data_dir, tmp_out):
    import os

    from cropstress.plans import grid_jobs
    from cropstress.sources import tables

    root = os.path.join(data_dir, "sf0.001")
    inputs = (tables.read_grid(spark, root), tables.read_shapes(spark, root),
              tables.read_crop_regions(spark, root), tables.read_crop_seasons(spark, root))
    spark.sql(f"CREATE DATABASE IF NOT EXISTS bucket_test LOCATION '{tmp_out}/db'")
    landed = grid_jobs.write_landed_table(observations.land_grid(inputs[0]), "bucket_test.landed",
                                          f"{tmp_out}/landed", buckets=8)
    raw = regional.regional_weather_metrics(*inputs, 2023, "2024-02-01 06:00:00").metrics
    again = regional.regional_weather_metrics(*inputs, 2023, "2024-02-01 06:00:00", landed=landed).metrics
    assert_same_metrics(raw, again)
    plan = again._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning(variable" not in plan
    spark.sql("DROP TABLE IF EXISTS bucket_test.landed")


def assert_same_metrics(a, b):
    """Same labelled rows; values equal up to summation order."""
    ra = sorted(tuple(r) for r in a.collect())
    rb = sorted(tuple(r) for r in b.collect())
    assert [r[:-1] for r in ra] == [r[:-1] for r in rb]
    assert [r[-1] for r in ra] == pytest.approx([r[-1] for r in rb], rel=1e-12, abs=1e-12)
