"""Forecasts look only at what was known, and beat the simple guesses."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from cropstress.operators import outlook

FIRST = (dt.date(2020, 1, 1) - dt.date(1970, 1, 1)).days
START = 1096  # 2023-01-01


def invented_series(seed=3, days=1461):
    """Seasons with noise and with departures that last for some weeks."""
    rng = np.random.default_rng(seed)
    lasting = np.zeros(days)
    for i in range(1, days):
        lasting[i] = 0.95 * lasting[i - 1] + rng.normal(0, 0.6)
    return 12 + 11 * np.sin(2 * np.pi * (np.arange(days) - 100) / 365.25) + lasting + rng.normal(0, 1.5, days)


def test_forecasts_beat_last_week_and_earlier_years():
    values = invented_series()
    error = lambda guess: np.abs(values[START:] - guess).mean()
    years = np.mean([values[START - 365 * k : START - 365 * k + 365] for k in (1, 2, 3)], axis=0)
    assert error(outlook.forecast_series(values, FIRST, START, 7)) < 0.9 * min(error(values[START - 7 : -7]), error(years))


@pytest.mark.parametrize("lead", [1, 7, 30])
def test_later_values_change_no_forecast(lead):
    values = invented_series()
    before = outlook.forecast_series(values, FIRST, START, lead)
    for day in (0, 1, 40, 300):
        changed = values.copy()
        changed[START + day - lead + 1 :] = 99.0
        assert np.array_equal(outlook.forecast_series(changed, FIRST, START, lead)[: day + 1], before[: day + 1])


def test_the_latest_known_value_counts():
    values = invented_series()
    changed = values.copy()
    changed[START + 33] += 50
    before, after = (outlook.forecast_series(v, FIRST, START, 7) for v in (values, changed))
    assert after[40] > before[40] and np.array_equal(after[:40], before[:40])


def test_short_histories_and_missing_values(spark):
    day = lambda year, n: dt.date(year, 1, 1) + dt.timedelta(days=n)
    rows = [("XA", "new", "tmax", day(2023, n), None if n == 1 else float(n)) for n in range(12) if n != 5]
    rows += [("XA", "never", "tmax", day(2023, 0), None), ("XA", "one", "tmin", day(2022, 10), 4.0), ("XA", "one", "tmin", day(2023, 0), 5.0)]
    means = spark.createDataFrame(rows, "location string, sub_location string, variable string, date date, mean_value double")
    got = {(r.sub_location, r.date): (r.actual, r.forecast) for r in outlook.temperature_outlook(means, 2023).collect()}
    assert len(got) == 13
    # the first week has nothing to learn from; then the latest value known a week before
    assert [got["new", day(2023, n)] for n in (1, 6, 7, 8, 9)] == [(None, None), (6.0, None), (7.0, 0.0), (8.0, 0.0), (9.0, 2.0)]
    assert got["never", day(2023, 0)] == (None, None)
    assert got["one", day(2023, 0)] == (5.0, pytest.approx(4.0))
