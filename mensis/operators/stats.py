"""Exploration statistics per area: lead-lag, correlation, persistence and drivers.

Shifts are by aligned rows, as the exploration defines them: for a pair of
series only the months where both are present are kept, and a lag moves
along those rows. Lagged copies are built as arrays over one window and
exploded, so each statistic is one grouped aggregate with map-side partial
aggregation; no series is ever collected into one task.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mensis.functions.columns import risk_class, safe_corr
from mensis.operators.features import (
    cpi_lag_columns,
    pct_change_columns,
    seasonal_anomaly,
)
from mensis.operators.panel import KEY, aligned_monthly_panel
from mensis.sources.tables import cut_lineage, table

TARGET = "food_cpi_yoy"
# Indicators screened for lead-lag correlation with food inflation, in ranking tie order.
INDICATORS = [
    "fx_official", "fx_chg_3m", "pms_price", "diesel_price", "fuel_shock_3m", "world_food_index",
    "cereals", "oils", "global_food_shock_3m", "rainfall_mm", "rainfall_anomaly",
]
LAGS = list(range(-6, 13))
MIN_PAIRS = 20
# Columns of the correlation matrix, in matrix order.
MATRIX_COLUMNS = [
    "food_cpi_yoy", "fx_official", "fx_chg_3m", "fx_chg_6m", "pms_price", "diesel_price", "fuel_shock_3m",
    "world_food_index", "cereals", "oils", "global_food_shock_3m", "rainfall_mm", "rainfall_anomaly",
    "food_cpi_lag1", "food_cpi_lag3", "food_cpi_lag6",
]
# Same-month drivers of food inflation.
DRIVERS = [
    "fx_chg_3m", "fuel_shock_3m", "global_food_shock_3m", "rainfall_anomaly", "fx_chg_6m", "cereals_shock_3m",
]
ACF_LAGS = 24
TREND_POINTS = 100


def exploration_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aligned panel with the changes, anomaly and inflation lags the exploration reads."""
    panel = aligned_monthly_panel(spark, tables_dir)
    out = panel.withColumns(pct_change_columns())
    out = out.withColumn("rainfall_anomaly", seasonal_anomaly("rainfall_mm"))
    return out.withColumns(cpi_lag_columns())


def long_pairs(panel: DataFrame, columns: list[str], name: str) -> DataFrame:
    """(area, name, month, y, x) for each column, kept where target and column are both present."""
    pairs = F.array(*[F.struct(F.lit(c).alias("name"), F.col(c).cast("double").alias("x")) for c in columns])
    return (
        panel.select(KEY, "month", F.col(TARGET).alias("y"), F.explode(pairs).alias("p"))
        .select(KEY, "month", "y", F.col("p.name").alias(name), F.col("p.x").alias("x"))
        .where(F.col("y").isNotNull() & F.col("x").isNotNull())
    )


def cross_correlation_of(panel: DataFrame, areas: DataFrame, indicators: list[str] = INDICATORS) -> DataFrame:
    """Pearson r of target[i] with indicator[i + lag] over aligned rows, for lags -6..12.

    r is null below 20 pairs or for a constant side; every area, indicator
    and lag gets a row.
    """
    pairs = long_pairs(panel, indicators, "indicator")
    w = Window.partitionBy(KEY, "indicator").orderBy("month")

    def at(lag: int) -> Column:
        if lag > 0:
            return F.lead("x", lag).over(w)
        if lag < 0:
            return F.lag("x", -lag).over(w)
        return F.col("x")

    shifted = F.array(*[F.struct(F.lit(L).alias("lag"), at(L).alias("xs")) for L in LAGS])
    exploded = pairs.withColumn("_shifted", shifted).select(KEY, "indicator", "y", F.explode("_shifted").alias("s")).select(
        KEY, "indicator", "y", F.col("s.lag").alias("lag"), F.col("s.xs").alias("xs")
    )
    stats = exploded.groupBy(KEY, "indicator", "lag").agg(
        F.regr_count("y", "xs").alias("n_pairs"), safe_corr("y", "xs").alias("_r")
    )
    grid = (
        areas.select(KEY)
        .distinct()
        .withColumn("indicator", F.explode(F.array(*[F.lit(i) for i in indicators])))
        .withColumn("lag", F.explode(F.array(*[F.lit(L) for L in LAGS])))
    )
    joined = grid.join(stats, [KEY, "indicator", "lag"], "left")
    n = F.coalesce(F.col("n_pairs"), F.lit(0)).cast("bigint")
    return joined.select(
        KEY, "indicator", F.col("lag").cast("int"), n.alias("n_pairs"),
        F.when(n >= MIN_PAIRS, F.col("_r")).alias("r"),
    )


def cross_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lead-lag correlation of food inflation with each indicator, lags -6 to 12 rows."""
    return cross_correlation_of(exploration_panel(spark, tables_dir), table(spark, tables_dir, "areas"))


def best_lead_of(xcorr: DataFrame) -> DataFrame:
    """Lag in -6..0 with the largest |r|; the most negative lag wins a tie."""
    w = Window.partitionBy(KEY, "indicator").orderBy(F.abs("r").desc(), F.col("lag").asc())
    return (
        xcorr.where(F.col("lag").between(-6, 0) & F.col("r").isNotNull())
        .withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") == 1)
        .select(KEY, "indicator", F.col("lag").alias("best_lag"), "r")
    )


def best_lead(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strongest lag from -6 to 0 per area and indicator."""
    return best_lead_of(cross_correlation(spark, tables_dir))


def best_strict_lead_of(xcorr: DataFrame) -> DataFrame:
    """Lag in -6..-1 with the largest |r|; ties go to positive r, then to the lag nearest zero."""
    best = (
        xcorr.where(F.col("lag").between(-6, -1) & F.col("r").isNotNull())
        .groupBy(KEY, "indicator")
        .agg(F.max(F.struct(F.abs("r").alias("a"), F.col("r").alias("r"), F.col("lag").alias("lag"))).alias("b"))
    )
    return best.select(KEY, "indicator", F.col("b.lag").alias("best_lag"), F.col("b.r").alias("r"))


def best_strict_lead(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strongest strict lead (-6 to -1 months) per area and indicator."""
    return best_strict_lead_of(cross_correlation(spark, tables_dir))


def rank_indicators_of(leads: DataFrame, k: int = 8, indicators: list[str] = INDICATORS) -> DataFrame:
    """Top ``k`` indicators by |r| per area, ties in declaration order, with direction."""
    order = F.array_position(F.array(*[F.lit(i) for i in indicators]), F.col("indicator"))
    w = Window.partitionBy(KEY).orderBy(F.abs("r").desc(), order.asc())
    ranked = leads.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return ranked.select(
        KEY, "rank", "indicator", "best_lag", "r",
        F.when(F.col("best_lag") < 0, "leads").otherwise("lags").alias("direction"),
    )


def rank_indicators(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eight indicators most correlated with food inflation per area."""
    return rank_indicators_of(best_lead(spark, tables_dir))


def correlation_matrix_of(panel: DataFrame, columns: list[str] = MATRIX_COLUMNS) -> DataFrame:
    """Lower triangle with diagonal of pairwise-complete Pearson correlations per area."""
    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[: i + 1]]
    cells = F.array(
        *[
            F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), F.col(a).cast("double").alias("xa"), F.col(b).cast("double").alias("xb"))
            for a, b in pairs
        ]
    )
    long = panel.select(KEY, F.explode(cells).alias("c")).select(KEY, "c.*")
    return long.groupBy(KEY, "col_a", "col_b").agg(
        F.regr_count("xa", "xb").alias("n"), safe_corr("xa", "xb").alias("r")
    )


def correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairwise correlations among sixteen panel columns per area."""
    return correlation_matrix_of(exploration_panel(spark, tables_dir))


def autocorrelation_of(series: DataFrame, column: str = TARGET, nlags: int = ACF_LAGS) -> DataFrame:
    """ACF with one overall mean and one denominator, lags 0..nlags, plus the 1.96/sqrt(n) band.

    Rows count observed values only (nulls dropped). A constant series, or a
    lag at or beyond the series length, gives 0.
    """
    x = series.where(F.col(column).isNotNull()).select(KEY, "month", F.col(column).alias("x"))
    whole = Window.partitionBy(KEY)
    ordered = Window.partitionBy(KEY).orderBy("month")
    centred = x.withColumns(
        {
            "d": F.col("x") - F.avg("x").over(whole),
            "_n": F.count(F.lit(1)).over(whole),
            "_const": F.min("x").over(whole) == F.max("x").over(whole),
        }
    )
    lagged = F.array(*[F.struct(F.lit(k).alias("lag"), (F.lag("d", k).over(ordered) if k else F.col("d")).alias("dk")) for k in range(nlags + 1)])
    exploded = centred.withColumn("_lagged", lagged).select(KEY, "d", "_n", "_const", F.explode("_lagged").alias("s")).select(
        KEY, "d", "_n", "_const", F.col("s.lag").alias("lag"), F.col("s.dk").alias("dk")
    )
    sums = exploded.groupBy(KEY, "lag").agg(
        F.sum(F.col("d") * F.col("dk")).alias("_num"),
        F.sum(F.col("d") * F.col("d")).alias("_den"),
        F.first("_n").alias("_n"),
        F.first("_const").alias("_const"),
    )
    acf = F.when(F.col("_const"), F.lit(0.0)).otherwise(F.coalesce(F.try_divide("_num", F.when(F.col("_den") > 0, F.col("_den"))), F.lit(0.0)))
    band = F.lit(1.96) / F.sqrt(F.col("_n").cast("double"))
    return sums.select(
        KEY, F.col("lag").cast("int"), acf.alias("acf"), band.alias("band"), (F.abs(acf) > band).alias("significant")
    )


def autocorrelation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Autocorrelation of food inflation at lags 0 to 24 per area."""
    panel = aligned_monthly_panel(spark, tables_dir).select(KEY, "month", TARGET)
    return autocorrelation_of(panel)


def acf_half_life_of(acf: DataFrame, level: float = 0.5) -> DataFrame:
    """First lag k >= 1 with ACF below ``level`` (null if none), and the ACF at lag 12."""
    return acf.groupBy(KEY).agg(
        F.min(F.when((F.col("lag") >= 1) & (F.col("acf") < level), F.col("lag"))).cast("int").alias("half_life"),
        F.max(F.when(F.col("lag") == 12, F.col("acf"))).alias("acf_12"),
    )


def acf_half_life(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Persistence of food inflation: half-life lag and 12-month autocorrelation."""
    return acf_half_life_of(autocorrelation(spark, tables_dir))


def driver_regression_of(panel: DataFrame, drivers: list[str] = DRIVERS) -> DataFrame:
    """Same-month Pearson r and least-squares line of the target on each driver."""
    cells = F.array(*[F.struct(F.lit(d).alias("driver"), F.col(d).cast("double").alias("x")) for d in drivers])
    long = panel.select(KEY, F.col(TARGET).alias("y"), F.explode(cells).alias("c")).select(
        KEY, "y", F.col("c.driver").alias("driver"), F.col("c.x").alias("x")
    )
    both = F.col("y").isNotNull() & F.col("x").isNotNull()
    agg = long.groupBy(KEY, "driver").agg(
        F.regr_count("y", "x").alias("n"),
        safe_corr("y", "x").alias("r"),
        F.regr_sxx("y", "x").alias("_sxx"),
        F.regr_sxy("y", "x").alias("_sxy"),
        F.regr_avgx("y", "x").alias("_mx"),
        F.regr_avgy("y", "x").alias("_my"),
        F.min(F.when(both, F.col("x"))).alias("x_min"),
        F.max(F.when(both, F.col("x"))).alias("x_max"),
    )
    usable = (F.col("n") >= 2) & (F.col("_sxx") > 0) & (F.col("x_min") < F.col("x_max"))
    slope = F.when(usable, F.try_divide("_sxy", "_sxx"))
    return agg.select(
        KEY, "driver", "n", "r", slope.alias("slope"),
        F.when(usable, F.col("_my") - slope * F.col("_mx")).alias("intercept"),
        "x_min", "x_max",
    )


def driver_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlation and fitted line of food inflation on each of six drivers, per area."""
    return driver_regression_of(exploration_panel(spark, tables_dir))


def t_test_p_value(r: Column, n: Column) -> Column:
    """Two-sided p-value of a Pearson r on n - 2 degrees of freedom.

    Uses the closed series for Student's t distribution function
    (Abramowitz and Stegun 26.7.3 and 26.7.4), evaluated with a JVM-side
    ``aggregate`` over the terms, so no Python runs per row.
    """
    v = n - 2
    a = F.least(F.abs(r), F.lit(1.0))
    c = F.greatest(F.lit(1.0) - a * a, F.lit(0.0))
    terms = F.floor(v / 2).cast("int")
    even = (v % 2) == 0
    steps = F.when(terms >= 2, F.sequence(F.lit(1), terms - 1)).otherwise(F.array().cast("array<int>"))

    def step(acc, j):
        jd = j.cast("double")
        ratio = F.when(even, (2 * jd - 1) / (2 * jd)).otherwise((2 * jd) / (2 * jd + 1))
        t = acc["t"] * c * ratio
        return F.struct(t.alias("t"), (acc["s"] + t).alias("s"))

    start = F.struct(F.lit(1.0).alias("t"), F.lit(1.0).alias("s"))
    series_sum = F.when(terms >= 1, F.aggregate(steps, start, step)["s"]).otherwise(F.lit(0.0))
    p_even = 1 - a * series_sum
    p_odd = 1 - (2 / math.pi) * (F.asin(a) + a * F.sqrt(c) * series_sum)
    p = F.when(even, p_even).otherwise(p_odd)
    p = F.greatest(F.lit(0.0), F.least(F.lit(1.0), p))
    return F.when(r.isNull() | (n < 3), F.lit(None).cast("double")).when(F.abs(r) >= 1, F.lit(0.0)).otherwise(p)


def significance_mark(p: Column) -> Column:
    return F.when(p < 0.001, "***").when(p < 0.01, "**").when(p < 0.05, "*").when(p.isNotNull(), "ns")


def correlation_significance_of(reg: DataFrame) -> DataFrame:
    p = t_test_p_value(F.col("r"), F.col("n"))
    return reg.select(KEY, "driver", "r", "n", p.alias("p_value")).withColumn(
        "mark", significance_mark(F.col("p_value"))
    )


def correlation_significance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two-sided p-value and significance mark of each driver correlation."""
    return correlation_significance_of(driver_regression(spark, tables_dir))


def trend_line_of(reg: DataFrame, points: int = TREND_POINTS) -> DataFrame:
    """Fitted values at evenly spaced x from the driver's minimum to its maximum."""
    rows = reg.where(F.col("slope").isNotNull()).withColumn("point", F.explode(F.sequence(F.lit(0), F.lit(points - 1))))
    x = F.col("x_min") + F.col("point") * (F.col("x_max") - F.col("x_min")) / (points - 1)
    return rows.select(
        KEY, "driver", F.col("point").cast("int"), x.alias("x"),
        (F.col("intercept") + F.col("slope") * x).alias("fitted"),
    )


def trend_line(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fitted driver line at 100 points across each driver's observed range."""
    return trend_line_of(driver_regression(spark, tables_dir))


def class_distribution_of(panel: DataFrame) -> DataFrame:
    """Months and percent of months per risk class; null classes are left out."""
    counts = (
        panel.select(KEY, risk_class(TARGET).alias("risk_class"))
        .where(F.col("risk_class").isNotNull())
        .groupBy(KEY, "risk_class")
        .agg(F.count(F.lit(1)).alias("months"))
    )
    total = F.sum("months").over(Window.partitionBy(KEY))
    return counts.withColumn("pct", F.col("months") * 100.0 / total)


def class_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Months and share of months in each inflation risk class per area."""
    return class_distribution_of(aligned_monthly_panel(spark, tables_dir).select(KEY, "month", TARGET))


def series_peak_of(panel: DataFrame, column: str = TARGET) -> DataFrame:
    """Maximum value per area and the earliest month holding it."""
    observed = panel.where(F.col(column).isNotNull())
    return observed.groupBy(KEY).agg(
        F.min_by("month", F.struct((-F.col(column)).alias("v"), F.col("month").alias("m"))).alias("peak_month"),
        F.max(column).alias("peak_value"),
    )


def series_peak(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Highest food inflation reached by each area and the month it was first reached."""
    return series_peak_of(aligned_monthly_panel(spark, tables_dir).select(KEY, "month", TARGET))


def report_labels_of(peaks: DataFrame) -> DataFrame:
    """'Jun 2024'-style month label and a one-decimal percent label of each peak."""
    return peaks.select(
        KEY,
        F.date_format("peak_month", "MMM yyyy").alias("peak_label"),
        F.format_string("%.1f%%", F.round("peak_value", 1)).alias("value_label"),
    )


def report_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text labels for each area's inflation peak."""
    return report_labels_of(series_peak(spark, tables_dir))


# ---------------------------------------------------------------- lead stability

# Length in years of the calendar periods compared, the year the first period
# starts, and the lead lags screened (as in best_lead).
STABILITY_YEARS = 5
STABILITY_FIRST_YEAR = 2010
LEAD_LAGS = list(range(-6, 1))


def driver_stability_of(
    panel: DataFrame,
    areas: DataFrame,
    indicators: list[str] = INDICATORS,
    years: int = STABILITY_YEARS,
    first_year: int = STABILITY_FIRST_YEAR,
) -> DataFrame:
    """Best lead of each indicator within consecutive calendar periods, beside the whole-series best lead.

    Shifts run along the aligned rows of the whole series, as in
    cross_correlation; each (target, shifted indicator) pair then belongs to
    the period of its target month. Within a period, the lag in -6..0 with
    the largest |r| over at least 20 pairs is the period's lead (the most
    negative lag wins a tie), and ``holds`` says whether it equals the lead
    over the whole series. A period without any usable lag gives no row.
    """
    pairs = long_pairs(panel, indicators, "indicator")
    w = Window.partitionBy(KEY, "indicator").orderBy("month")
    shifted = F.array(
        *[F.struct(F.lit(L).alias("lag"), (F.lag("x", -L).over(w) if L < 0 else F.col("x")).alias("xs")) for L in LEAD_LAGS]
    )
    start_year = F.lit(first_year) + F.floor((F.year("month") - first_year) / years).cast("int") * years
    exploded = (
        pairs.withColumns({"_shifted": shifted, "period_start": F.make_date(start_year, F.lit(1), F.lit(1))})
        .select(KEY, "indicator", "period_start", "y", F.explode("_shifted").alias("s"))
        .select(KEY, "indicator", "period_start", "y", F.col("s.lag").alias("lag"), F.col("s.xs").alias("xs"))
    )
    stats = exploded.groupBy(KEY, "indicator", "period_start", "lag").agg(
        F.regr_count("y", "xs").alias("n_pairs"), safe_corr("y", "xs").alias("r")
    )
    usable = stats.where((F.col("n_pairs") >= MIN_PAIRS) & F.col("r").isNotNull())
    order = Window.partitionBy(KEY, "indicator", "period_start").orderBy(F.abs("r").desc(), F.col("lag").asc())
    best = usable.withColumn("_k", F.row_number().over(order)).where(F.col("_k") == 1)
    whole = best_lead_of(cross_correlation_of(panel, areas, indicators)).select(
        KEY, "indicator", F.col("best_lag").alias("whole_best_lag")
    )
    return best.join(whole, [KEY, "indicator"], "left").select(
        KEY, "indicator", "period_start",
        F.add_months("period_start", years * 12 - 1).alias("period_end"),
        F.col("lag").cast("int").alias("best_lag"), "r", "n_pairs",
        F.col("whole_best_lag").cast("int"),
        (F.col("lag") == F.col("whole_best_lag")).alias("holds"),
    )


def driver_stability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each indicator's lead over food inflation holds in every five-year period, per area."""
    panel = cut_lineage(exploration_panel(spark, tables_dir))
    return driver_stability_of(panel, table(spark, tables_dir, "areas"))
