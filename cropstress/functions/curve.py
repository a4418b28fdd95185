"""A space-filling curve over the Earth's cells, so that tables sorted by it can be read region
by region.

The curve is a Z-order: the bits of a cell's row and column alternate in its number, so cells
near each other have mostly near numbers, and every aligned square is one range of it.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Cells of the curve in degrees, and the bits that their row and column need.
CURVE_STEP, CURVE_BITS = 0.25, 11

# Squares of 2^5 by 2^5 cells, 8 degrees wide, of which the Earth has 1,035.
SQUARE_BITS = 5

# Areas that a scan is limited to at most: as ranges of the curve, and as boxes. Boxes take
# eight comparisons each, and many of them outgrow what the JVM compiles.
MOST_AREAS, MOST_BOXES = 16, 3


def _spread(number: Column) -> Column:
    """The bits of ``number`` with a zero before each."""
    bits = [F.shiftleft(F.shiftright(number, b).bitwiseAND(F.lit(1)), 2 * b) for b in range(CURVE_BITS)]
    return reduce(lambda a, b: a.bitwiseOR(b), bits)


def curve_number(lat="lat", lon="lon") -> Column:
    """The place on the curve of a point with its longitude in [-180, 180)."""
    row = F.floor((F.col(lat) + 90.0) / CURVE_STEP).cast("long")
    column = F.floor((F.col(lon) + 180.0) / CURVE_STEP).cast("long")
    return F.shiftleft(_spread(row), 1).bitwiseOR(_spread(column))


@dataclass(frozen=True)
class Area:
    """A range of the curve and the box that holds its points; ``points`` counts them."""

    first: int
    last: int
    south: float
    north: float
    west: float
    east: float
    points: int

    def joined(self, other: Area) -> Area:
        return replace(
            self, last=max(self.last, other.last), south=min(self.south, other.south), north=max(self.north, other.north),
            west=min(self.west, other.west), east=max(self.east, other.east), points=self.points + other.points)


def areas(points: DataFrame, most: int = MOST_AREAS) -> list[Area]:
    """At most ``most`` areas that hold all ``points`` (lat, lon).

    Points are grouped by square, so the rows that reach the driver are bounded by the Earth's
    squares. Of squares that follow each other on the curve, those with the smallest gap
    between them are joined.
    """
    numbered = points.select("lat", "lon", curve_number().alias("number"))
    squares = numbered.groupBy(F.shiftright("number", 2 * SQUARE_BITS).alias("_square")).agg(
        F.min("number"), F.max("number"), F.min("lat"), F.max("lat"), F.min("lon"), F.max("lon"), F.count(F.lit(1)))
    return _fewer(sorted((Area(*row[1:]) for row in squares.collect()), key=lambda a: a.first), most)


def _fewer(found: list[Area], most: int) -> list[Area]:
    found = list(found)
    while len(found) > most:
        i = min(range(len(found) - 1), key=lambda i: found[i + 1].first - found[i].last)
        found[i : i + 2] = [found[i].joined(found[i + 1])]
    return found


def any_of(conditions: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, conditions) if conditions else F.lit(False)


def on_curve(found: list[Area], column: str = "curve") -> Column:
    """Whether ``column``, a place on the curve, lies in one of the areas."""
    return any_of([F.col(column).between(a.first, a.last) for a in found])


def in_boxes(found: list[Area], margin: float = 0.0) -> Column:
    """Whether stored coordinates lie in the box of one of the areas, their longitude in
    either convention (-180..180 or 0..360), give or take ``margin``."""
    def box(a: Area) -> Column:
        bands = [F.col("lon").between(a.west - margin + shift, a.east + margin + shift) for shift in (-360.0, 0.0, 360.0)]
        return F.col("lat").between(a.south - margin, a.north + margin) & any_of(bands)

    return any_of([box(a) for a in _fewer(found, MOST_BOXES)])
