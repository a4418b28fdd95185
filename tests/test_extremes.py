"""Heatwaves and floods against a search over single cell-days."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from cropstress.operators import extremes, graph

CELLS = "variable string, lat_bin long, lon_bin long, day int, lat double, lon double, reading double, sum_flood double"


def as_cells(spark, days):
    """Readings from (variable, lat, lon, day, value)."""
    rows = [(v, int(lat // 0.25), int(lon // 0.25), day, lat, lon, value if v == "tmax" else 0.0, value if v == "precip" else None)
            for v, lat, lon, day, value in days]
    return spark.createDataFrame(rows, CELLS)


def searched(days, spacing=0.5):
    """The events found by walking from one qualifying cell-day to the next."""
    limit = {"tmax": 40, "precip": 100}
    left = {(v, lat, lon, day): value for v, lat, lon, day, value in days if value is not None and value > limit[v]}
    events = []
    while left:
        event, queue = {}, [next(iter(left))]
        while queue:
            place = queue.pop()
            if place not in left:
                continue
            event[place] = left.pop(place)
            v, lat, lon, day = place
            wrapped = [(lon + step + 180) % 360 - 180 for step in (spacing, -spacing)]
            queue += [(v, lat, lon, day + 1), (v, lat, lon, day - 1), (v, lat + spacing, lon, day), (v, lat - spacing, lon, day)]
            queue += [(v, lat, x, day) for x in wrapped]
        date = lambda day: dt.date(1970, 1, 1) + dt.timedelta(days=day)
        day, lat, lon = min((p[3], p[1], p[2]) for p in event)
        peak = max(event.values())
        events.append(({"tmax": "HI40", "precip": "PG100"}[place[0]], date(day), lat, lon, date(max(p[3] for p in event)),
                       len(event), len({p[1:3] for p in event}), peak, date(min(p[3] for p in event if event[p] == peak))))
    return sorted(events)


@pytest.mark.parametrize("share", [0.25, 0.5])
def test_events_equal_a_search_over_cell_days(spark, share):
    rng = random.Random(7)
    columns = [178.75, 179.25, 179.75, -179.75, -179.25]  # across the 180th meridian
    days = [(v, 40.25 + 0.5 * row, lon, day, float(hot + rng.randrange(5)) if rng.random() < share else cold)
            for v, hot, cold in (("tmax", 41, 40.0), ("precip", 101, None)) for row in range(5) for lon in columns for day in range(20, 60)]
    got = sorted(map(tuple, extremes.extreme_weather_events(as_cells(spark, days)).collect()))
    assert got == searched(days)
    assert sum(e[5] for e in got if e[0] == "HI40") == sum(d[0] == "tmax" and d[4] > 40 for d in days)


def test_long_spells_meet_once_and_corners_do_not(spark):
    long = [("tmax", 10.25, 5.25, day, 41.0) for day in range(0, 200)]
    beside = [("tmax", 10.25, 5.75, day, 42.0) for day in (50, 51, 130)]
    corner = [("tmax", 9.75, 4.75, 60, 43.0)]
    cells = as_cells(spark, long + beside + corner)
    links = extremes.spell_links(extremes.cell_spells(extremes.extreme_cell_days(cells)), 0.5)
    assert links.count() == 2
    assert sorted(map(tuple, extremes.extreme_weather_events(cells).collect())) == searched(long + beside + corner)


def test_no_extreme_days_give_no_events(spark):
    assert extremes.extreme_weather_events(as_cells(spark, [("tmax", 1.25, 1.25, 1, 40.0), ("precip", 1.25, 1.25, 1, 100.0000001)])).count() == 0


def test_components_of_long_chains(spark):
    links = spark.range(1, 60).select(F.col("id").alias("a"), (F.col("id") - 1).alias("b")).where("a != 30")
    got = {r.uid: r.root for r in graph.components(links).collect()}
    assert got == {i: 0 if i < 30 else 30 for i in range(60)}
