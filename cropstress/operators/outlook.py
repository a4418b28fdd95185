"""Temperature forecasts for regions, some days ahead.

A forecast is the season's usual value plus what is left of the latest known departure
from it. Both are learned per region and variable from the days known before the first forecast.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cropstress.operators.metrics import REGION

# Sine waves a year in the seasonal curve, and how strongly short histories flatten them
# (as so many days without a season).
WAVES = 2
FLATTENING = 5.0
# Departures are averaged over this many of the latest known days.
RECENT_DAYS = 10


def season_curve(days: np.ndarray) -> np.ndarray:
    """The yearly waves at each day number, one column each."""
    angle = 2 * np.pi * np.outer(days / 365.2425, np.arange(1, WAVES + 1))
    return np.hstack([np.sin(angle), np.cos(angle)])


def forecast_series(values: np.ndarray, first_day: int, start: int, lead: int) -> np.ndarray:
    """Forecasts for the days from place ``start`` on in ``values``, one value a day (NaN:
    missing) beginning on day number ``first_day``.

    The forecast at place i uses values up to place i - lead only. Before anything could be
    learned it is the latest value known then, and NaN if there is none.
    """
    waves = season_curve(first_day + np.arange(len(values)))
    learned = np.flatnonzero(~np.isnan(values[: max(start - lead + 1, 0)]))
    known = pd.Series(values).shift(lead)
    if len(learned) == 0:
        return known.ffill().to_numpy()[start:]
    level = values[learned].mean()
    centre = waves[learned].mean(axis=0)
    x = waves[learned] - centre
    weights = np.linalg.solve(x.T @ x + FLATTENING * np.eye(x.shape[1]), x.T @ (values[learned] - level))
    usual = level + (waves - centre) @ weights
    departure = pd.Series(values - usual)
    recent = departure.shift(lead).rolling(RECENT_DAYS, min_periods=1).mean().fillna(0.0).to_numpy()
    past, then = recent[learned], departure.to_numpy()[learned]
    lasting = np.clip(past @ then / (past @ past + FLATTENING), 0.0, 1.0)
    return (usual + lasting * recent)[start:]


def temperature_outlook(means: DataFrame, year: int, lead: int = 7) -> DataFrame:
    """Forecasts ``lead`` days ahead for every region, variable and day of ``year`` in ``means``
    (region, variable, date, mean_value), next to the actual value.

    A series has one row a day, so each fits a task however large the grid is. No forecast
    depends on values dated less than ``lead`` days before it.
    """
    if lead < 1:
        raise ValueError("lead must be at least 1 day")
    first = (dt.date(year, 1, 1) - dt.date(1970, 1, 1)).days

    def predict(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        begin = min(rows["day"].min(), first)
        series = np.full(rows["day"].max() - begin + 1, np.nan)
        series[rows["day"] - begin] = rows["mean_value"]
        rows = rows[rows["day"] >= first]
        forecasts = forecast_series(series, begin, first - begin, lead)
        return pd.DataFrame({
            "location": key[0], "sub_location": key[1], "variable": key[2], "day": rows["day"],
            "actual": rows["mean_value"], "forecast": forecasts[rows["day"] - first]})

    known = means.where(F.year("date") <= year).select(*REGION, "variable", F.unix_date("date").alias("day"), "mean_value")
    found = known.groupBy(*REGION, "variable").applyInPandas(
        predict, "location string, sub_location string, variable string, day int, actual double, forecast double")
    return found.select(*REGION, "variable", F.date_from_unix_date("day").alias("date"), *[
        F.nanvl(c, F.lit(None).cast("double")).alias(c) for c in ("actual", "forecast")])
