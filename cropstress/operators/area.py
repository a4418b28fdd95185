"""Regional metrics weighted by true area, border cells counted in part.

Every observation stands for the square around its point. Its weight in a region is the
integral of the cosine of latitude over the part of the square inside the region's ring, in
square degrees. Rings are cut into rows of small squares, half a grid spacing wide, so that grids
with their points on whole multiples of the spacing or halfway between both fit.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cropstress.functions import geo
from cropstress.operators.metrics import DEFAULT_RULES, METRIC_TYPES, REGION, StressRules, stress_conditions
from cropstress.operators.spatial import CELL

# Weights below this, in square degrees, are what rounding leaves of squares that only touch a ring.
SMALLEST_WEIGHT = 1e-9


def _strips(low, high, x_low, slope):
    """The sides of a ring inside one row, as sections (y0, y1, x0, x1, sign) between heights at
    which no side begins, ends or crosses another. By the even-odd rule the inside of a strip
    lies between its first and second side, its third and fourth, and so on: ``sign`` is -1 for
    a left side and 1 for a right one."""
    levels = np.unique(np.concatenate([low, high]))
    for bottom, top in zip(levels[:-1], levels[1:]):
        side = np.flatnonzero((low <= bottom) & (high >= top))
        at = lambda y: x_low[side] + (y - low[side]) * slope[side]
        cuts = [bottom, top]
        order = np.lexsort((at(top), at(bottom)))
        if (np.diff(at(top)[order]) < 0).any():
            first, second = np.triu_indices(len(side), 1)
            below, above = at(bottom)[first] - at(bottom)[second], at(top)[first] - at(top)[second]
            cross = below * above < 0
            cuts = np.unique(np.concatenate([cuts, bottom + (top - bottom) * below[cross] / (below - above)[cross]]))
        for y0, y1 in zip(cuts[:-1], cuts[1:]):
            sign = np.empty(len(side))
            sign[np.argsort(at((y0 + y1) / 2), kind="stable")] = np.where(np.arange(len(side)) % 2, 1.0, -1.0)
            yield np.column_stack([np.full(len(side), y0), np.full(len(side), y1), at(y0), at(y1), sign])


def row_areas(sides: np.ndarray, row: int, size: float) -> tuple[np.ndarray, np.ndarray]:
    """Columns and weights of the squares of one ``row`` that a ring covers. ``sides`` are the
    ring's edges (south lat, its lon, north lat, its lon) that reach into the row."""
    south, x_south, north, x_north = sides.T
    slope = (x_north - x_south) / (north - south)
    low, high = np.maximum(south, row * size), np.minimum(north, (row + 1) * size)
    y0, y1, x0, x1, sign = np.concatenate(list(_strips(low, high, x_south + (low - south) * slope, slope))).T
    # cut the sections at the columns, so that each piece lies in one square
    west, east = np.floor(np.minimum(x0, x1) / size), np.floor(np.maximum(x0, x1) / size)
    pieces = (east - west).astype(int) + 1
    of = np.repeat(np.arange(len(pieces)), pieces)
    column = west[of] + np.arange(len(of)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    run = np.where(x1 == x0, 1.0, x1 - x0)[of]
    ends = [np.clip((edge * size - x0[of]) / run, 0, 1) for edge in (column, column + 1)]
    upright = (x1 == x0)[of]
    start, end = np.where(upright, 0, np.minimum(*ends)), np.where(upright, 1, np.maximum(*ends))
    height, width = (y1 - y0)[of], (x1 - x0)[of]
    middle, half = np.radians(y0[of] + height * (start + end) / 2), np.radians(height * (end - start) / 2)
    # the integral of the cosine over a piece's height, and of the cosine times the distance
    # from the middle; the latter as a series, as half a row is a small angle
    whole = np.degrees(2 * np.cos(middle) * np.sin(half))
    tilt = -2 * np.sin(middle) * (half**2 / 3 - half**4 / 30 + half**6 / 840)
    from_west = x0[of] + width * (start + end) / 2 - column * size
    own = from_west * whole + np.degrees(width * (end - start) / 2 * tilt)
    # a piece also bounds all squares west of it
    place, count = (column - column.min()).astype(int), int(column.max() - column.min()) + 1
    beyond = np.bincount(place, sign[of] * whole * size, count)
    weights = np.bincount(place, sign[of] * own, count) + beyond[::-1].cumsum()[::-1] - beyond
    return column.min().astype(int) + np.arange(count), weights


def square_areas(lookup: DataFrame, size: float) -> DataFrame:
    """The part of every region's ring in each square of side ``size``: (region, row, column,
    area), even-odd rule on plane coordinates. One task handles one row of a region at a time."""
    def measure(key: tuple, sides: pd.DataFrame) -> pd.DataFrame:
        columns, weights = row_areas(sides[["south", "x_south", "north", "x_north"]].to_numpy(), key[2], size)
        return pd.DataFrame({"location": key[0], "sub_location": key[1], "row": key[2], "column": columns, "area": weights})

    edge = lambda south, x_south, north, x_north: F.struct(
        F.col(f"e.{south}").alias("south"), F.col(f"e.{x_south}").alias("x_south"),
        F.col(f"e.{north}").alias("north"), F.col(f"e.{x_north}").alias("x_north"))
    upward = F.when(F.col("e.alat") < F.col("e.blat"), edge("alat", "alon", "blat", "blon")).otherwise(edge("blat", "blon", "alat", "alon"))
    sides = (
        lookup.where(F.size("coordinates") > 0).select(*REGION, F.explode(geo.ring_edges("coordinates")).alias("e"))
        .where("e.alat != e.blat").select(*REGION, upward.alias("side")).select(*REGION, "side.*")
    )
    rows = F.sequence(F.floor(F.col("south") / size), F.ceil(F.col("north") / size) - 1)
    return sides.withColumn("row", F.explode(rows)).groupBy(*REGION, "row").applyInPandas(
        measure, "location string, sub_location string, row long, column long, area double")


def cell_weights(squares: DataFrame, size: float) -> DataFrame:
    """The weight in each region of a grid cell twice as wide as the squares, for every corner
    of a square as its centre: (region, lat, lon, lattice indices, weight)."""
    corner = lambda name: F.explode(F.array(F.col(name), F.col(name) + 1))
    return (
        squares.select(*REGION, "area", "column", corner("row").alias("lat_bin"))
        .select(*REGION, "area", "lat_bin", corner("column").alias("lon_bin"))
        .groupBy(*REGION, *CELL).agg(F.sum("area").alias("weight")).where(F.col("weight") >= SMALLEST_WEIGHT)
        .withColumns({"lat": F.col("lat_bin") * F.lit(size), "lon": F.col("lon_bin") * F.lit(size)})
    )


def area_weighted_metrics(cells: DataFrame, weights: DataFrame, totals: DataFrame,
                          rules: StressRules = DEFAULT_RULES) -> DataFrame:
    """One row per region, day and metric code: the weighted mean, or the share of the observed
    area under stress, with ``covered``, the observed part of the region's whole area.

    ``cells`` are readings with lattice indices, ``totals`` the regions' areas (region, area).
    """
    weight = F.col("weight")
    under = {name: F.sum(F.when(condition, weight).otherwise(0.0)).alias(name) for name, condition in stress_conditions(rules).items()}
    days = (
        cells.join(weights.select(*REGION, *CELL, "weight"), CELL)
        .groupBy(*REGION, "variable", "date")
        .agg(F.sum(weight).alias("_weight"), F.sum(weight * F.col("reading")).alias("mean"), *under.values())
        .join(totals, REGION)
    )
    codes = F.array(*[
        F.struct(F.lit(variable).alias("variable"), F.lit(code).alias("type"), (F.col(stat) / F.col("_weight")).alias("value"))
        for code, variable, stat in METRIC_TYPES])
    covered = F.least(F.col("_weight") / F.col("area"), F.lit(1.0))
    return (
        days.select(*REGION, "variable", "date", covered.alias("covered"), F.explode(codes).alias("m"))
        .where("m.variable = variable").select(*REGION, "date", "m.type", "m.value", "covered")
    )
