"""Heatwaves and floods as events that spread over the map and over days."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cropstress.functions import geo
from cropstress.operators import observations
from cropstress.operators.graph import components
from cropstress.operators.metrics import DEFAULT_RULES, StressRules
from cropstress.session import materialize

# Spells of neighbouring cells are matched within blocks of this many days.
BLOCK_DAYS = 32


def extreme_cell_days(cells: DataFrame, rules: StressRules = DEFAULT_RULES) -> DataFrame:
    """The cell-days above the highest heat threshold (HI40) or the flood threshold (PG100),
    from the cells' readings. Flood totals are rounded, so that the order of their sum does
    not decide."""
    heat = F.col("variable") == "tmax"
    return (
        cells.where(F.col("variable").isin("tmax", "precip"))
        .withColumns({
            "type": F.when(heat, "HI40").otherwise("PG100"),
            "value": F.when(heat, F.col("reading")).otherwise(F.round("sum_flood", 6)),
        })
        .where(F.col("value") > F.when(heat, rules.heat[-1]).otherwise(rules.flood_mm))
        .select(*observations.CELL_KEY, "type", "day", "value")
    )


def cell_spells(cell_days: DataFrame) -> DataFrame:
    """Longest runs of consecutive days of one cell and type, on the clustering of
    ``land_grid``. ``id`` orders spells by type, first day, latitude and longitude."""
    place = F.row_number().over(Window.partitionBy(*observations.CELL_KEY).orderBy("day"))
    return (
        cell_days.withColumn("_run", F.col("day") - place)
        .groupBy(*observations.CELL_KEY, "type", "_run")
        .agg(
            F.min("day").alias("first"), F.max("day").alias("last"),
            # of equal values the earliest day has the greatest negated number
            F.max(F.struct("value", (-F.col("day")).alias("day"))).alias("peak"),
        )
        .select(F.struct("type", "first", "lat", "lon").alias("id"), "last", "peak")
    )


def spell_links(spells: DataFrame, spacing: float) -> DataFrame:
    """Pairs (a, b) of spells of one type that share a day in cells next to each other, north
    to south or east to west, also across the 180th meridian.

    Cells are numbered in half spacings, so their centres may lie on whole multiples of the
    spacing or halfway between. Each spell looks only north and east, among the spells of
    the same weeks; the block in which the later of two spells begins yields the pair.
    """
    half = spacing / 2
    around, west = round(360 / half), round(-180 / half)
    block = lambda day: F.floor(day / F.lit(BLOCK_DAYS))
    placed = spells.select(
        "id", "id.type", "id.first", "last",
        geo.lattice_index("id.lat", half).alias("row"), geo.lattice_index("id.lon", half).alias("column"),
        F.explode(F.sequence(block(F.col("id.first")), block(F.col("last")))).alias("block"),
    )
    cell = lambda row, column: F.struct(row.alias("row"), column.alias("column"))
    row, column = F.col("row"), F.col("column")
    east = F.pmod(column + 2 - west, F.lit(around)) + west
    looking = placed.withColumn("cell", F.explode(F.array(cell(row + 2, column), cell(row, east)))).select(
        "type", "block", "cell.row", "cell.column", F.col("id").alias("a"), F.col("first").alias("a_first"), F.col("last").alias("a_last"))
    return (
        looking.join(placed, ["type", "block", "row", "column"])
        .where("a_first <= last AND first <= a_last")
        .where(F.col("block") == block(F.greatest("a_first", "first")))
        .select("a", F.col("id").alias("b"))
    )


def extreme_weather_events(cells: DataFrame, spacing: float = 0.5, rules: StressRules = DEFAULT_RULES) -> DataFrame:
    """One row per heatwave (HI40) or flood (PG100): a largest set of cell-days that are
    linked through the same cell on consecutive days or neighbouring cells on one day.

    ``cells`` are readings of ``metrics.cell_readings``. Days of a cell are joined to spells
    before any cells are compared, so the graph has one node per spell. The smallest spell
    of an event names it: its first day, and there the southernmost, then westernmost cell.
    """
    spells = materialize(cell_spells(extreme_cell_days(cells, rules)), "spells")
    roots = components(spell_links(spells, spacing)).withColumnRenamed("uid", "id")
    # one row per event and cell first: a huge event is added up by many tasks
    by_cell = (
        spells.join(roots, "id", "left")
        .groupBy(F.coalesce("root", "id").alias("event"), "id.lat", "id.lon")
        .agg(F.sum(F.col("last") - F.col("id.first") + 1).alias("days"), F.max("last").alias("last"), F.max("peak").alias("peak"))
    )
    events = by_cell.groupBy("event").agg(
        F.max("last").alias("last"), F.sum("days").alias("cell_days"), F.count(F.lit(1)).alias("cells"), F.max("peak").alias("peak"))
    date = F.date_from_unix_date
    return events.select(
        "event.type", date("event.first").alias("first_day"), F.col("event.lat").alias("first_lat"), F.col("event.lon").alias("first_lon"),
        date("last").alias("last_day"), "cell_days", "cells", F.col("peak.value").alias("peak_value"), date(-F.col("peak.day")).alias("peak_day"))
