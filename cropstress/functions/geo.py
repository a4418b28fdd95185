"""Planar geometry on lat/lon columns, built from Spark's higher-order functions.

Rings are ``array<array<double>>`` of ``[lat, lon]`` pairs. A ring is closed
implicitly; a repeated closing vertex only adds a zero-length edge. Containment is
strict: a point on an edge or vertex is outside.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_STEP = 0.25


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def normalize_longitude(col) -> Column:
    """Wrap a longitude into [-180, 180): ((lon + 180) mod 360) - 180.

    Idempotent; 180 maps to -180, 260.25 to -99.75, 359.75 to -0.25.
    """
    return F.pmod(_c(col) + F.lit(180.0), F.lit(360.0)) - F.lit(180.0)


def coordinate_bin(col, step: float = DEFAULT_STEP) -> Column:
    """Integer bin of a coordinate: floor(value / step).

    Equal coordinates share a bin. Used as a leading partition key next to the
    exact coordinates: Spark normalises DOUBLE keys of windows and aggregations
    (NaN, -0.0), so a shuffle on the raw doubles would not be reused by them,
    while one on these integers is.
    """
    return F.floor(_c(col) * F.lit(1.0 / step)).cast("long")


def ring_edges(ring) -> Column:
    """Array of edges ``struct(alat, alon, blat, blon)``, last vertex back to first."""
    r = _c(ring)
    n = F.size(r)
    return F.when(
        n > 0,
        F.transform(
            F.sequence(F.lit(0), n - 1),
            lambda i: F.named_struct(
                F.lit("alat"), r[i][0], F.lit("alon"), r[i][1],
                F.lit("blat"), r[F.pmod(i + 1, n)][0], F.lit("blon"), r[F.pmod(i + 1, n)][1],
            ),
        ),
    ).otherwise(F.array().cast("array<struct<alat:double,alon:double,blat:double,blon:double>>"))


def _cross(e, plat, plon) -> Column:
    return (e["blon"] - e["alon"]) * (plat - e["alat"]) - (e["blat"] - e["alat"]) * (plon - e["alon"])


def lattice_units(col, step: float = DEFAULT_STEP) -> Column:
    """A coordinate counted in lattice steps. What division leaves next to a whole number is
    that number, so 38.3 lies on a lattice of 0.1 although neither is exact in binary."""
    units = _c(col) / F.lit(step)
    return F.when(F.abs(units - F.rint(units)) < F.lit(1e-9), F.rint(units)).otherwise(units)


def lattice_index(col, step: float = DEFAULT_STEP) -> Column:
    """The number k of the lattice value k * step that a stored coordinate means; null off the
    lattice. A thousandth of a step is allowed for, since some files hold single precision."""
    units = _c(col) / F.lit(step)
    return F.when(F.abs(units - F.rint(units)) < F.lit(1e-3), F.rint(units)).cast("long")


def crossing(e, row) -> Column:
    """Where a lattice row meets the edge ``e`` (both in lattice units), as a struct.

    ``turn``: the first column that is not left of the edge, null if the edge ends on the row
    without crossing it; ``on``: the columns that lie on the edge.
    """
    flat = e["alat"] == e["blat"]
    at = F.rint(e["alon"] + (row - e["alat"]) * (e["blon"] - e["alon"]) / F.when(~flat, e["blat"] - e["alat"]))
    crosses = (e["alat"] > row) != (e["blat"] > row)
    left = (_cross(e, row, at) > 0) == (e["blat"] > e["alat"])
    touched = F.when(_cross(e, row, at) == 0, F.array(at.cast("long"))).otherwise(F.array().cast("array<long>"))
    return F.struct(
        F.when(crosses, at.cast("long") + left.cast("long")).alias("turn"),
        F.when(flat, between(F.least(e["alon"], e["blon"]), F.greatest(e["alon"], e["blon"]))).otherwise(touched).alias("on"),
    )


def between(lo, hi) -> Column:
    """The whole numbers from ``lo`` to ``hi``; empty when the span holds none.

    Guarded because ``sequence`` counts down when its start exceeds its end.
    """
    start, stop = F.ceil(lo).cast("long"), F.floor(hi).cast("long")
    return F.when(start <= stop, F.sequence(start, stop)).otherwise(F.array().cast("array<long>"))


def lattice_indices(lo, hi, step: float = DEFAULT_STEP) -> Column:
    """Indices k with lo <= k * step <= hi; empty when the span holds none."""
    return between(lattice_units(lo, step), lattice_units(hi, step))
