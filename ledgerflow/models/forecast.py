"""Monthly revenue forecasting: trend and yearly seasonality, plus a macro adjustment.

The trend model follows Taylor and Letham (2018): a piecewise-linear trend
with changepoints spread over the first 80% of the history, whose slope
changes are shrunk towards zero (prior scale 0.10), plus a Fourier series for
yearly seasonality. It is fitted by penalised least squares on the series
scaled by its largest absolute value; the season is a share of the trend, so
it grows with it. Monthly data supports at most six
yearly harmonics, and series under two years get none. The 80% band holds
both the error of a single month and that of the fit, which grows with the
horizon and is larger for short series.

Every series is one task of a grouped ``applyInPandas``, so a table of many
series (per country, per customer) fits in parallel and only the small
parameter table comes back. The macro adjustment is a boosted regression of
residuals (scaled by each series' mean) on rate, CPI and sector index, pooled
over all series.
"""

from __future__ import annotations

import sys

from collections.abc import Iterator
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Functions of this module run inside Python tasks; shipping them by value
# means executors need only numpy and pandas, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MIN_MONTHS = 6
MACRO_FEATURES = ["bank_rate", "cpi", "sector_index"]
YEAR_DAYS = 365.25
#: Fits of a seasonal series, each with the level that the one before it found.
LEVEL_FITS = 4


@dataclass(frozen=True)
class TrendSettings:
    changepoint_prior: float = 0.10
    changepoint_range: float = 0.8
    max_changepoints: int = 25
    yearly_order: int = 6
    seasonality_prior: float = 10.0
    #: Series shorter than this get a straight trend without a season.
    full_trend_months: int = 24


PARAM_FIELDS = [
    T.StructField("first_day", T.LongType()),
    T.StructField("span_days", T.DoubleType()),
    T.StructField("y_scale", T.DoubleType()),
    T.StructField("changepoints", T.ArrayType(T.DoubleType())),
    T.StructField("beta", T.ArrayType(T.DoubleType())),
    T.StructField("order", T.IntegerType()),
    T.StructField("level", T.ArrayType(T.DoubleType())),
    T.StructField("sigma", T.DoubleType()),
    T.StructField("free_months", T.DoubleType()),
    T.StructField("spread", T.ArrayType(T.DoubleType())),
    T.StructField("months", T.IntegerType()),
    T.StructField("mean_y", T.DoubleType()),
    T.StructField("r2", T.DoubleType()),
]


def _terms(days: np.ndarray, first_day: float, span: float, changepoints: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Columns of the trend, and the waves of the season."""
    t = (days - first_day) / span
    trend = np.column_stack([np.ones_like(t), t, np.maximum(t[:, None] - changepoints, 0.0)])
    angles = [2 * np.pi * k * days / YEAR_DAYS for k in range(1, order + 1)]
    waves = [wave(angle) for angle in angles for wave in (np.sin, np.cos)]
    return trend, np.column_stack(waves) if waves else np.empty((len(t), 0))


def _design(trend: np.ndarray, waves: np.ndarray, level: np.ndarray) -> np.ndarray:
    """Columns of the trend, then those of the season, which swings in proportion to ``level`` (a trend's coefficients)."""
    return np.hstack([trend, waves * (trend @ level)[:, None]])


def _penalised_fit(x: np.ndarray, pen: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Coefficients of the penalised least-squares fit, and the inverse of ``x'x + diag(pen**2)``.

    One QR factorisation gives both, at a fraction of the cost of singular
    values; these serve only months that do not determine the trend.
    """
    rows, target = np.vstack([x, np.diag(pen)]), np.concatenate([y, np.zeros(len(pen))])
    q, r = np.linalg.qr(rows)
    sizes = np.abs(np.diag(r))
    if sizes.min() <= 1e-10 * sizes.max():
        return np.linalg.lstsq(rows, target, rcond=None)[0], np.linalg.pinv(x.T @ x + np.diag(pen**2))
    root = np.linalg.inv(r)
    return root @ (q.T @ target), root @ root.T


def fit_series(days: np.ndarray, y: np.ndarray, s: TrendSettings = TrendSettings()) -> dict:
    """Fit one series; ``days`` are epoch days of the month starts."""
    order_ = np.argsort(days)
    days, y = days[order_].astype(float), y[order_].astype(float)
    n = len(y)
    first, span = float(days[0]), float(max(days[-1] - days[0], 1.0))
    t = (days - first) / span
    n_cp = min(s.max_changepoints, max(int(np.floor(s.changepoint_range * n)) - 1, 0)) if n >= s.full_trend_months else 0
    cps = np.linspace(0, s.changepoint_range, n_cp + 2)[1:-1] if n_cp > 0 else np.array([])
    cps = np.array([t[np.argmin(np.abs(t - c))] for c in cps]) if len(cps) else cps
    # A yearly pattern shows only once it repeats.
    order = int(min(s.yearly_order, n // 8)) if n >= s.full_trend_months else 0
    scale = float(np.max(np.abs(y))) or 1.0
    ys = y / scale
    pen = np.zeros(2 + len(cps) + 2 * order)
    pen[2 : 2 + len(cps)] = 1.0 / s.changepoint_prior
    pen[2 + len(cps) :] = 1.0 / s.seasonality_prior
    # The season multiplies the trend, so each fit takes the level from the one before it.
    level = np.eye(2 + len(cps))[0]
    terms = _terms(days, first, span, cps, order)
    for _ in range(LEVEL_FITS if order else 1):
        x = _design(*terms, level)
        beta, inverse = _penalised_fit(x, pen, ys)
        used, level = level, beta[: 2 + len(cps)]
    fitted = x @ beta * scale
    resid = y - fitted
    # The penalised fit uses as many terms as its hat matrix has trace; what is
    # left of the months says how large the errors are.
    free = max(n - float(np.trace(x @ inverse @ x.T)), 1.0)
    sigma = float(np.sqrt(np.sum(resid**2) / free))
    ss_tot = float(np.sum((y - y.mean()) ** 2))
    r2 = 1.0 - float(np.sum(resid**2)) / ss_tot if ss_tot > 0 else 0.0
    return {
        "first_day": int(first),
        "span_days": span,
        "y_scale": scale,
        "changepoints": [float(c) for c in cps],
        "beta": [float(b) for b in beta],
        "order": order,
        "level": [float(b) for b in used],
        "sigma": sigma,
        "free_months": free,
        "spread": [float(v) for v in inverse.ravel()],
        "months": n,
        "mean_y": float(y.mean()),
        "r2": max(r2, 0.0),
    }


def normal_to_t(z: float, freedom: float) -> float:
    """Quantile of Student's t from that of the normal distribution (Cornish-Fisher expansion)."""
    return z + (z**3 + z) / (4 * freedom) + (5 * z**5 + 16 * z**3 + 3 * z) / (96 * freedom**2)


def predict_series(params: dict, days: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fitted value and 80% band at the given epoch days.

    The band holds the error of a single month and that of the fit itself,
    which grows beyond the months the model has seen.
    """
    terms = _terms(days.astype(float), params["first_day"], params["span_days"], np.array(params["changepoints"]), params["order"])
    x = _design(*terms, np.array(params["level"]))
    yhat = x @ np.array(params["beta"]) * params["y_scale"]
    spread = np.array(params["spread"]).reshape(x.shape[1], -1)
    of_fit = np.maximum(np.einsum("ij,jk,ik->i", x, spread, x), 0.0)
    half = normal_to_t(NormalDist().inv_cdf(0.9), params["free_months"]) * params["sigma"] * np.sqrt(1.0 + of_fit)
    return yhat, yhat - half, yhat + half


def _key_fields(df: DataFrame, keys: tuple[str, ...]) -> list[T.StructField]:
    return [df.schema[k] for k in keys]


def _join_null_safe(a: DataFrame, b: DataFrame, on: list[str], how: str = "inner") -> DataFrame:
    """Join on columns compared null-safely (a NULL key is a key like any other)."""
    cond = None
    for k in on:
        c = F.col(f"_a.{k}").eqNullSafe(F.col(f"_b.{k}"))
        cond = c if cond is None else cond & c
    rest = [c for c in b.columns if c not in on]
    return a.alias("_a").join(b.alias("_b"), cond, how).select("_a.*", *[F.col(f"_b.{c}") for c in rest])


def fit_trend_models(series: DataFrame, keys: tuple[str, ...], settings: TrendSettings = TrendSettings()) -> DataFrame:
    """One parameter row per series with at least six months (others are left out).

    ``series`` has the key columns, ``ds`` (month start) and ``y``; a single
    series carries a constant key column.
    """
    schema = T.StructType(_key_fields(series, keys) + PARAM_FIELDS)
    names = [f.name for f in schema.fields]

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.dropna(subset=["y"])
        if len(pdf) < MIN_MONTHS:
            return pd.DataFrame(columns=names)
        out = fit_series(pdf["day"].to_numpy(dtype=float), pdf["y"].to_numpy(dtype=float), settings)
        for k in keys:
            out[k] = pdf[k].iloc[0]
        return pd.DataFrame([out])[names]

    prepared = series.select(*keys, F.unix_date("ds").alias("day"), F.col("y").cast("double"))
    return prepared.groupBy(*keys).applyInPandas(fit, schema)


def short_series(series: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Series left out of fitting: fewer than six months with revenue."""
    return series.filter(F.col("y").isNotNull()).groupBy(*keys).agg(F.count(F.lit(1)).alias("months")).filter(
        F.col("months") < MIN_MONTHS
    )


def predict_trend(params: DataFrame, points: DataFrame | Column, keys: tuple[str, ...]) -> DataFrame:
    """yhat, lower and upper for each (keys, ds) of ``points`` whose series has a model.

    ``points`` may also be a column of dates (an array), the same for every
    series. Each series is then forecast where its parameters are: they are
    neither computed twice nor joined and shuffled with every month.
    """
    out_schema = T.StructType(
        _key_fields(params, keys)
        + [
            T.StructField("ds", T.DateType()),
            T.StructField("yhat", T.DoubleType()),
            T.StructField("lower", T.DoubleType()),
            T.StructField("upper", T.DoubleType()),
        ]
    )
    names = [f.name for f in out_schema.fields]

    def predict(pdf: pd.DataFrame) -> pd.DataFrame:
        if pdf.empty:
            return pd.DataFrame(columns=names)
        p = pdf.iloc[0].to_dict()
        yhat, lo, hi = predict_series(p, pdf["_day"].to_numpy(dtype=float))
        out = pdf[list(keys)].copy()
        out["ds"] = pdf["ds"].to_numpy()
        out["yhat"], out["lower"], out["upper"] = yhat, lo, hi
        return out[names]

    def predict_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for start in range(0, len(pdf), 1_000):
                rows = pdf.iloc[start : start + 1_000]
                bands = [np.column_stack(predict_series(p, np.asarray(p["_days"]))) for p in rows.to_dict("records")]
                out = rows[[*keys, "_ds"]].explode("_ds", ignore_index=True).rename(columns={"_ds": "ds"})
                out[["yhat", "lower", "upper"]] = np.vstack(bands)
                yield out[names]

    if isinstance(points, Column):
        return params.select("*", points.alias("_ds"), F.transform(points, F.unix_date).alias("_days")).mapInPandas(predict_rows, out_schema)
    pts = points.select(*keys, "ds", F.unix_date("ds").alias("_day"))
    return _join_null_safe(pts, params, list(keys)).groupBy(*keys).applyInPandas(predict, out_schema)


def next_months(as_of, horizon: int = 12) -> Column:
    """First days of the ``horizon`` months after the month of ``as_of``, as an array."""
    start = F.add_months(F.trunc(F.lit(as_of).cast("date"), "month"), 1)
    return F.sequence(start, F.add_months(start, horizon - 1), F.expr("INTERVAL 1 MONTH"))


def months_after(as_of, horizon: int = 12) -> Column:
    """The same months, a row each."""
    return F.explode(next_months(as_of, horizon))


def residuals(series: DataFrame, params: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """In-sample fitted values and residuals y - yhat, with each series' mean."""
    fitted = predict_trend(params, series, keys).select(*keys, "ds", "yhat")
    joined = _join_null_safe(series, fitted, [*keys, "ds"])
    out = joined.withColumn("residual", F.col("y") - F.col("yhat"))
    return _join_null_safe(out, params.select(*keys, "mean_y"), list(keys))


def backtest(series: DataFrame, keys: tuple[str, ...], as_of, months: int, horizon: int = 12) -> DataFrame:
    """Errors of past forecasts by months ahead: horizon_months, forecast_count, error_share, covered_share.

    Every series is forecast from each of the ``months`` month ends before the
    month of ``as_of``, as a series of its own that ends there.
    """
    this_month = F.trunc(F.lit(as_of).cast("date"), "month")
    last_known = F.explode(F.sequence(F.add_months(this_month, -months), F.add_months(this_month, -1), F.expr("INTERVAL 1 MONTH")))
    past = series.select(*keys, "ds", "y", last_known.alias("made")).filter("ds <= made")
    by = (*keys, "made")
    params = fit_trend_models(past, by)
    ahead = F.explode(F.sequence(F.add_months("made", 1), F.add_months("made", horizon), F.expr("INTERVAL 1 MONTH")))
    forecasts = predict_trend(params, params.select(*by, ahead.alias("ds")).filter(F.col("ds") <= this_month), by)
    both = _join_null_safe(forecasts, series.filter("y IS NOT NULL").select(*keys, "ds", "y"), [*keys, "ds"])
    lower, value, upper = (F.greatest(F.col(c), F.lit(0.0)) for c in ("lower", "yhat", "upper"))
    missed = both.groupBy(F.months_between("ds", "made").cast("int").alias("horizon_months")).agg(
        F.count(F.lit(1)).alias("forecast_count"),
        (F.sum(F.abs(F.col("y") - value)) / F.sum("y")).alias("error_share"),
        F.avg(F.col("y").between(lower, upper).cast("double")).alias("covered_share"),
    )
    horizons = series.sparkSession.range(1, horizon + 1).select(F.col("id").cast("int").alias("horizon_months"))
    return horizons.join(missed, "horizon_months", "left").fillna(0, ["forecast_count"])


@dataclass(frozen=True)
class MacroBoostParams:
    trees: int = 100
    depth: int = 3
    learning_rate: float = 0.05


class MacroAdjustment:
    """Boosted regression trees over the macro indicators of a month.

    A tree is a value, or a feature's place, a threshold, and the trees for
    rows at most and above it. ``importances`` is each feature's share of the
    error that all splits removed.
    """

    def __init__(self, trees: list, rate: float, importances: list[float], rmse: float):
        self.trees, self.rate, self.importances, self.rmse = trees, rate, importances, rmse

    def predict(self, conditions: list[float]) -> float:
        """Residual to expect under these indicators, as a share of a series' mean."""
        return self.rate * sum(_leaf(tree, conditions) for tree in self.trees)


def _leaf(tree, row) -> float:
    while isinstance(tree, (list, tuple)):
        feature, threshold, low, high = tree
        tree = low if row[feature] <= threshold else high
    return tree


def grow_tree(x: np.ndarray, n: np.ndarray, total: np.ndarray, depth: int, gains: np.ndarray):
    """The tree that removes most squared error, one split at a time, from ``n`` rows a month with these sums.

    Adds what each feature's splits removed to ``gains``.
    """
    mean = float(total.sum() / n.sum())
    best = (1e-12 * float(np.abs(total).max()) ** 2, None)
    for feature in range(x.shape[1]) if depth else ():
        order = np.argsort(x[:, feature], kind="stable")
        value, rows, sums = x[order, feature], np.cumsum(n[order]), np.cumsum(total[order])
        cut = np.nonzero(np.diff(value))[0]
        if len(cut):
            left, right = (sums[cut], rows[cut]), (sums[-1] - sums[cut], rows[-1] - rows[cut])
            gain = left[0] ** 2 / left[1] + right[0] ** 2 / right[1] - sums[-1] ** 2 / rows[-1]
            at = int(np.argmax(gain))
            if gain[at] > best[0]:
                best = (float(gain[at]), (feature, float(value[cut[at]] + value[cut[at] + 1]) / 2))
    if best[1] is None:
        return mean
    feature, threshold = best[1]
    gains[feature] += best[0]
    low = x[:, feature] <= threshold
    return [feature, threshold, *(grow_tree(x[side], n[side], total[side], depth - 1, gains) for side in (low, ~low))]


def fit_macro_adjustment(resid: DataFrame, params: MacroBoostParams = MacroBoostParams()) -> tuple[MacroAdjustment | None, int]:
    """Boosted regression of residual / series mean on the three macro indicators, and the rows it used.

    Uses months where all three indicators are known; needs six such rows,
    else returns no model (an adjustment of 0). Every series shares a month's
    indicators, and squared error needs only the count and the sum of its
    rows. Spark adds these up over all series, and the trees grow on one row a
    month: the result is that of a fit on all rows.
    """
    target = F.col("residual") / F.col("mean_y")
    months = (
        resid.dropna(subset=["residual", *MACRO_FEATURES])
        .filter(F.col("mean_y") != 0)
        .groupBy(*MACRO_FEATURES)
        .agg(F.count(F.lit(1)).alias("n"), F.sum(target).alias("total"), F.sum(target * target).alias("squares"))
        .orderBy(*MACRO_FEATURES)
        .toPandas()
    )
    used = int(months["n"].sum())
    if used < MIN_MONTHS:
        return None, used
    x, n, total = months[MACRO_FEATURES].to_numpy(float), months["n"].to_numpy(float), months["total"].to_numpy(float)
    fitted, gains, trees = np.zeros(len(x)), np.zeros(x.shape[1]), []
    for _ in range(params.trees):
        trees.append(grow_tree(x, n, total - n * fitted, params.depth, gains))
        fitted += params.learning_rate * np.array([_leaf(trees[-1], row) for row in x])
    error = months["squares"].sum() - 2 * (fitted @ total) + n @ fitted**2
    shares = (gains / gains.sum() if gains.sum() else gains).tolist()
    return MacroAdjustment(trees, params.learning_rate, shares, float(np.sqrt(max(error, 0.0) / used))), used
