"""Region-level daily metrics: means and stress shares.

The plan for any metric family is the same: per-cell readings and stress flags
(precipitation windows included) -> broadcast join to the masks -> one grouped
aggregation per (region, variable, day), which Spark splits into a map-side partial
and a final step. Every family and the wide and long layouts are projections of
that one small table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cropstress.functions.values import is_missing, reading
from cropstress.operators import spatial, timeseries

REGION = ["location", "sub_location"]


@dataclass(frozen=True)
class StressRules:
    """Thresholds of the stress shares; every comparison is strict."""

    heat: tuple = (33.0, 35.0, 40.0)
    frost: float = 0.0
    dry_days: int = 40
    dry_mm: float = 40.0
    flood_days: int = 10
    flood_mm: float = 100.0

    @property
    def lookback_days(self) -> int:
        """Days before a target day that its precipitation windows reach."""
        return max(self.dry_days, self.flood_days) - 1


DEFAULT_RULES = StressRules()

# Metric codes per variable, in output order, with the statistic behind each.
METRIC_TYPES = [
    ("TMAX", "tmax", "mean"),
    ("HI33", "tmax", "hi33"),
    ("HI35", "tmax", "hi35"),
    ("HI40", "tmax", "hi40"),
    ("TMIN", "tmin", "mean"),
    ("FRI0", "tmin", "fri0"),
    ("PRCP", "precip", "mean"),
    ("PL40", "precip", "pl40"),
    ("PG100", "precip", "pg100"),
]
TYPES_BY_VARIABLE = {}
for _type, _var, _ in METRIC_TYPES:
    TYPES_BY_VARIABLE.setdefault(_var, []).append(_type)
STRESS = ["hi33", "hi35", "hi40", "fri0", "pl40", "pg100"]


def stress_conditions(rules: StressRules = DEFAULT_RULES) -> dict:
    """Boolean per cell-day for every stress share, gated by variable."""
    v = F.col("variable")
    r = F.col("reading")
    h33, h35, h40 = rules.heat
    return {
        "hi33": (v == "tmax") & (r > h33),
        "hi35": (v == "tmax") & (r > h35),
        "hi40": (v == "tmax") & (r > h40),
        "fri0": (v == "tmin") & (r < rules.frost),
        "pl40": (v == "precip") & (F.col("sum_dry") < rules.dry_mm),
        "pg100": (v == "precip") & (F.col("sum_flood") > rules.flood_mm),
    }


def cell_readings(observations: DataFrame, rules: StressRules = DEFAULT_RULES, variables=None) -> DataFrame:
    """Per landed observation: the value as the metrics read it and the
    precipitation window totals.

    ``reading`` is the value with missing read as 0 (and precipitation clamped at
    0); ``present`` says whether a value was observed. ``sum_dry`` and
    ``sum_flood`` are full-window totals, null when a day of the window lacks a row.
    Only precipitation goes through the windows. ``variables`` names those that
    ``observations`` can hold, when known, so that no empty branch is planned.
    """
    obs = timeseries.with_day(observations)
    bins = ["lat_bin", "lon_bin"] if "lat_bin" in obs.columns else []
    cells = obs.select(
        "variable", *bins, "day", "date", "lat", "lon",
        reading("variable", "value").alias("reading"),
        (~is_missing("value")).alias("present"),
    )
    rain = cells.where(F.col("variable") == "precip").select(
        "*",
        timeseries.full_window_sum("reading", cells, rules.dry_days).alias("sum_dry"),
        timeseries.full_window_sum("reading", cells, rules.flood_days).alias("sum_flood"),
    )
    nothing = F.lit(None).cast("double")
    others = cells.where(F.col("variable") != "precip").select(
        "*", nothing.alias("sum_dry"), nothing.alias("sum_flood"))
    if variables is None:
        return others.unionByName(rain)
    if "precip" not in variables:
        return others
    return rain if set(variables) == {"precip"} else others.unionByName(rain)


def region_day_stats(cells: DataFrame, masks: DataFrame, counts: DataFrame,
                     rules: StressRules = DEFAULT_RULES, extra: dict | None = None) -> DataFrame:
    """One row per (region, variable, day) with cells.

    mean_value: mean reading; n_cells: cells averaged; n_values and mean_present:
    the same over observed values only; k_<share>: cells meeting each stress
    condition; n_points: the region's lattice points. ``masks`` and ``counts``
    should already carry a broadcast hint when their size allows.
    """
    conditions = dict(stress_conditions(rules))
    conditions.update(extra or {})
    aggs = [
        F.avg("reading").alias("mean_value"),
        F.count(F.lit(1)).alias("n_cells"),
        F.count_if(F.col("present")).alias("n_values"),
        F.avg(F.when(F.col("present"), F.col("reading"))).alias("mean_present"),
    ] + [F.count_if(cond).alias(f"k_{name}") for name, cond in conditions.items()]
    return (
        spatial.cell_region_join(cells, masks)
        .groupBy(*REGION, "variable", "date")
        .agg(*aggs)
        .join(counts.select(*REGION, "n_points"), REGION, "inner")
    )


def share(count_col: str, denominator: str = "n_points") -> F.Column:
    return F.try_divide(F.col(count_col).cast("double"), F.col(denominator).cast("double"))


def fail_on_gaps(stats: DataFrame) -> DataFrame:
    """Fail the job when a (region, variable) series misses a day between its
    first and last day. Evaluated on the small per-day table."""
    series = Window.partitionBy(*REGION, "variable")
    days = F.count(F.lit(1)).over(series)
    span = F.datediff(F.max("date").over(series), F.min("date").over(series)) + 1
    message = F.concat(
        F.lit("missing day in the series of "), F.col("location"), F.lit("/"),
        F.col("sub_location"), F.lit(" "), F.col("variable"),
    )
    # a filter holds whichever columns are read later
    checked = stats.withColumn("_gap", F.when(days < span, message))
    return checked.where(F.when(F.col("_gap").isNotNull(), F.raise_error(F.col("_gap")).cast("boolean")).otherwise(True)).drop("_gap")


def fill_gaps(stats: DataFrame) -> DataFrame:
    """Give every (region, variable) series a row for each day between its first
    and last day: a missing day gets a null mean and zero counts."""
    series = [*REGION, "variable"]
    spans = stats.groupBy(*series).agg(F.min("date").alias("_first"), F.max("date").alias("_last"),
                                       F.max("n_points").alias("_points"))
    days = spans.select(*series, "_points", F.explode(F.sequence("_first", "_last")).alias("date"))
    counts = [c for c in stats.columns if c.startswith("k_") or c in ("n_cells", "n_values")]
    filled = days.join(stats, [*series, "date"], "left")
    return filled.select(
        *series, "date",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts],
        "mean_value", "mean_present",
        F.coalesce(F.col("n_points"), F.col("_points")).alias("n_points"),
    )


def heat_index(stats: DataFrame) -> DataFrame:
    return stats.where(F.col("variable") == "tmax").select(
        *REGION, "date", F.col("mean_value").alias("tmax_mean"),
        share("k_hi33").alias("hi33"), share("k_hi35").alias("hi35"), share("k_hi40").alias("hi40"),
    )


def frost_risk(stats: DataFrame) -> DataFrame:
    return stats.where(F.col("variable") == "tmin").select(
        *REGION, "date", F.col("mean_value").alias("tmin_mean"), share("k_fri0").alias("fri0"),
    )


def dry_spell_risk(stats: DataFrame) -> DataFrame:
    return stats.where(F.col("variable") == "precip").select(
        *REGION, "date", F.col("mean_value").alias("prcp_mean"), share("k_pl40").alias("pl40"),
    )


def flood_risk(stats: DataFrame) -> DataFrame:
    return stats.where(F.col("variable") == "precip").select(
        *REGION, "date", share("k_pg100").alias("pg100"),
    )


def zonal_daily_mean(stats: DataFrame) -> DataFrame:
    return stats.select(*REGION, "variable", "date", "mean_value", F.col("n_cells").cast("long"))


def daily_mean_skip_missing(stats: DataFrame) -> DataFrame:
    return stats.select(
        *REGION, "variable", "date", F.col("mean_present").alias("mean_value"),
        F.col("n_values").cast("long").alias("n_values"),
    )


def stress_share_observed(stats: DataFrame) -> DataFrame:
    """Shares divided by the cells of that variable observed that day."""
    def observed(name):
        variable = {"hi33": "tmax", "hi35": "tmax", "hi40": "tmax", "fri0": "tmin",
                    "pl40": "precip", "pg100": "precip"}[name]
        return F.max(F.when(F.col("variable") == variable, share(f"k_{name}", "n_cells"))).alias(name)
    return stats.groupBy(*REGION, "date").agg(*[observed(n) for n in STRESS])


def _metric_value(stat: str) -> F.Column:
    return F.col("mean_value") if stat == "mean" else share(f"k_{stat}")


def stack_metrics(stats: DataFrame, types=None) -> DataFrame:
    """Long rows (region, date, type, value), one per metric code of the row's
    variable; ``types`` restricts the codes."""
    wanted = [t for t in METRIC_TYPES if types is None or t[0] in types]
    by_variable = {}
    for code, variable, stat in wanted:
        by_variable.setdefault(variable, []).append(
            F.struct(F.lit(code).alias("type"), _metric_value(stat).alias("value"))
        )
    rows = None
    for variable, items in by_variable.items():
        branch = F.array(*items)
        rows = (F.when(F.col("variable") == variable, branch) if rows is None
                else rows.when(F.col("variable") == variable, branch))
    if rows is None:
        raise ValueError("no metric type selected")
    return (
        stats.where(F.col("variable").isin(list(by_variable)))
        .select(*REGION, "date", F.explode(rows).alias("m"))
        .select(*REGION, "date", "m.type", "m.value")
    )


def region_daily_wide(long: DataFrame) -> DataFrame:
    """One row per region and day with a column per metric code."""
    cols = [
        F.max(F.when(F.col("type") == code, F.col("value"))).alias(code.lower())
        for code, _, _ in METRIC_TYPES
    ]
    return long.groupBy(*REGION, "date").agg(*cols)


def label_metrics(long: DataFrame, catalog: DataFrame, run_ts) -> DataFrame:
    """Attach crop and finer region from each matching catalogue row, and the run
    stamp; a catalogue row listed twice yields two rows."""
    return long.join(catalog.select(*REGION, "sub_sub_location", "crop"), REGION, "inner").select(
        run_ts.alias("ts"), "date", "type", *REGION, "sub_sub_location", "crop", "value"
    )


def exceedance_ratio(cells: DataFrame, masks: DataFrame, counts: DataFrame, variable: str,
                     threshold: float) -> DataFrame:
    """Daily share of a region's lattice points whose reading of ``variable`` is
    strictly above ``threshold``."""
    v = cells.where(F.col("variable") == variable)
    return (
        spatial.cell_region_join(v, masks)
        .groupBy(*REGION, "date")
        .agg(F.count_if(F.col("reading") > threshold).alias("k"))
        .join(counts.select(*REGION, "n_points"), REGION, "inner")
        .select(*REGION, "date", share("k").alias("ratio"))
    )


def cell_coverage(cells: DataFrame, masks: DataFrame, counts: DataFrame) -> DataFrame:
    """Per region: lattice points, distinct grid cells matching them, and the
    ratio, the highest share a stress metric of the region can reach."""
    matched = (
        spatial.cell_region_join(cells, masks)
        .groupBy(*REGION).agg(F.count(F.lit(1)).alias("matched_cells"))
    )
    return counts.join(matched, REGION, "left").select(
        *REGION, F.col("n_points").cast("long"),
        F.coalesce(F.col("matched_cells"), F.lit(0)).cast("long").alias("matched_cells"),
        F.try_divide(F.coalesce(F.col("matched_cells"), F.lit(0)).cast("double"),
                     F.col("n_points").cast("double")).alias("max_share"),
    )


def in_season(month_col, start_col="start_month", end_col="end_month") -> F.Column:
    """Whether a month lies in a season; a start after the end wraps the new year."""
    m, a, b = F.col(month_col) if isinstance(month_col, str) else month_col, F.col(start_col), F.col(end_col)
    return F.when(a <= b, (m >= a) & (m <= b)).otherwise((m >= a) | (m <= b))


def season_metric_summary(labelled: DataFrame, seasons: DataFrame) -> DataFrame:
    """Per crop region, crop and metric code: the days of the metric table inside
    the crop's growing season, the mean and peak value over them, and the days with
    a value above zero (for the shares: days with any land under that stress).
    Crops without a season give no rows."""
    keys = ["location", "sub_location", "sub_sub_location", "crop", "type"]
    return (
        labelled.join(seasons.select("crop", "start_month", "end_month"), "crop", "inner")
        .where(in_season(F.month("date")))
        .groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("days"),
            F.avg("value").alias("mean_value"),
            F.max("value").alias("max_value"),
            F.count_if(F.col("value") > 0).alias("positive_days"),
        )
    )
