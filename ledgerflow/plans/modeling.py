"""Model jobs over a landing folder: train, score, forecast and flag.

Models are saved to a :class:`ModelStore` under the session's shared folder,
tagged by ``as_of`` and a fingerprint of the landed files they are trained
from; a scoring query loads the saved model and trains it first only when
none exists for that data, so the weekly training and the daily scoring can
run as separate jobs. Metadata and the registry persist across runs.
"""

from __future__ import annotations

import logging
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import DEFAULT_AS_OF
from ..functions.explain import risk_factor_phrase, top_features
from ..functions.rules import anomaly_reason
from ..models import classifier as clf
from ..models import forecast as fc
from ..models import isolation as iso
from ..models.shapley import feature_contributions, load_trees
from ..models.store import ModelStore, latest_registry
from ..sources.store import TableStore, work_root
from ..operators import features, insights, macro, marts, risk, settlements
from ..operators.features import ANOMALY_FEATURES, CLASSIFIER_FEATURES
from .ledger import Ledger
from .outputs import write_checked

log = logging.getLogger(__name__)

CLASSIFIER = "overdue_classifier"
FORECASTER = "revenue_forecaster"
MACRO_MODEL = "revenue_macro_adjustment"
DETECTOR = "anomaly_detector"
MODELS = (CLASSIFIER, FORECASTER, DETECTOR)
SERIES_KEY = "series"


def model_store(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> ModelStore:
    return ModelStore.for_ledger(spark, root, as_of)


class Inputs:
    """A ledger and the features of all its invoices."""

    def __init__(self, ledger: Ledger):
        self.ledger = ledger

    @cached_property
    def features(self) -> DataFrame:
        led = self.ledger
        return features.invoice_features(led.invoices, led.payments, led.macro, led.as_of)

    def derived_once(self) -> Inputs:
        """The same, with the features written to the checkpoint folder now, for jobs that read them several times."""
        work_root(self.ledger.spark)
        self.features = self.features.checkpoint()
        return self


# -- overdue classifier ----------------------------------------------------


def train_classifier(
    spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, store: ModelStore | None = None, retrain: bool = False, inputs: Inputs | None = None
) -> dict:
    """Train (or reuse) the classifier for this ledger and date; returns its metadata."""
    store = store or model_store(spark, root, as_of)
    if not retrain and store.current_path(CLASSIFIER):
        return store.info(CLASSIFIER)
    inputs = inputs or Inputs(Ledger(spark, root, as_of))
    labelled = features.training_rows(inputs.features, inputs.ledger.as_of)
    result = clf.fit_overdue_classifier(labelled)
    info = {
        "model_name": CLASSIFIER,
        "outcome": "trained" if result.trained else "skipped",
        "auc_roc": None if result.auc_roc is None else round(result.auc_roc, 4),
        "accuracy": None if result.accuracy is None else round(result.accuracy, 4),
        "training_rows": result.training_rows,
        "feature_count": len(CLASSIFIER_FEATURES),
        "trained_at": datetime.now().isoformat(),
    }
    if result.trained:
        path = store.new_model_path(CLASSIFIER)
        result.model.write().save(path)
        store.publish(CLASSIFIER, path, info)
        store.upsert_metadata(
            {
                "model_name": CLASSIFIER,
                "trained_at": datetime.now(),
                "accuracy": info["accuracy"],
                "auc_roc": info["auc_roc"],
                "training_rows": result.training_rows,
                "feature_count": len(CLASSIFIER_FEATURES),
                "engine_version": clf.engine_version(),
            }
        )
        store.register(CLASSIFIER, info)
    return info


def classifier_metadata(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    info = train_classifier(spark, root, as_of)
    schema = "model_name string, auc_roc double, accuracy double, training_rows int, feature_count int"
    row = (CLASSIFIER, info.get("auc_roc"), info.get("accuracy"), info.get("training_rows"), info.get("feature_count"))
    return spark.createDataFrame([row] if info.get("outcome") == "trained" else [], schema)


def saved_classifier(store: ModelStore) -> str:
    path = store.current_path(CLASSIFIER)
    if path is None:
        raise FileNotFoundError("no trained overdue classifier; scoring needs one")
    return path


def _explained_candidates(inputs: Inputs, store: ModelStore) -> DataFrame:
    """Valid scoring candidates with margin and Shapley contributions, in one Arrow pass."""
    cand = clf.assemble(features.scoring_rows(inputs.features))
    return feature_contributions(cand, load_trees(store.spark, saved_classifier(store)), passthrough=("customer_id", "balance"))


def contributions(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Exact Shapley contributions of each feature to each candidate's margin."""
    store = model_store(spark, root, as_of)
    train_classifier(spark, root, as_of, store)
    return _explained_candidates(Inputs(Ledger(spark, root, as_of)), store).select("invoice_id", "contributions", "base_value")


def _with_top_factor(df: DataFrame) -> DataFrame:
    return df.withColumn("top_feature", top_features(F.col("contributions"), CLASSIFIER_FEATURES)[0]).withColumn(
        "top_risk_factor", risk_factor_phrase(F.col("top_feature"))
    )


def top_risk_factors(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return _with_top_factor(contributions(spark, root, as_of)).select("invoice_id", "top_feature", "top_risk_factor")


def main_risk_drivers(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, n: int = 3) -> DataFrame:
    """The ``n`` strongest drivers of each scored invoice, by name and as phrases."""
    named = contributions(spark, root, as_of).withColumn("_top", top_features(F.col("contributions"), CLASSIFIER_FEATURES, n))
    return named.select(
        "invoice_id",
        "contributions",
        F.array_join("_top", ", ").alias("top_features"),
        F.transform("_top", risk_factor_phrase).alias("risk_factors"),
    )


def score_overdue(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Predictions of a classifier trained on this ledger; see :func:`predictions`."""
    store = model_store(spark, root, as_of)
    train_classifier(spark, root, as_of, store)
    return predictions(Inputs(Ledger(spark, root, as_of)), store)


def predictions(inputs: Inputs, store: ModelStore) -> DataFrame:
    """Predictions for every valid candidate: probability, tier, delay, cost, top factor.

    The probability is the boosted model's logistic link of its margin,
    1 / (1 + exp(-2 margin)), rounded to 4 places; tier and delay follow
    from the rounded value.
    """
    explained = _with_top_factor(_explained_candidates(inputs, store))
    scored = explained.withColumn("p", F.round(1.0 / (1.0 + F.exp(-2.0 * F.col("margin"))), 4))
    rate = macro.latest_macro(inputs.ledger.macro).select("bank_rate").scalar()
    return risk.predictions(scored, rate).select(
        "invoice_id",
        "customer_id",
        "overdue_probability",
        "risk_tier",
        "top_risk_factor",
        "estimated_delay_days",
        "implicit_cost_at_current_rate",
    )


def model_accuracy_card(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The classifier's AUC when it has exactly one recorded value, and its verdict."""
    store = model_store(spark, root, as_of)
    train_classifier(spark, root, as_of, store)
    meta = store.metadata().filter(F.col("model_name") == CLASSIFIER)
    card = meta.agg(
        F.when(F.count_distinct("auc_roc") == 1, F.max("auc_roc")).cast("double").alias("model_accuracy")
    )
    return card.withColumn("insight", insights.model_accuracy_insight())


def model_registry(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    store = model_store(spark, root, as_of)
    run_training(spark, root, as_of)
    return latest_registry(store.registry())


# -- revenue forecaster ----------------------------------------------------


def _ledger_series(led: Ledger) -> DataFrame:
    return features.revenue_series(led.invoices, led.customers, led.macro).withColumn(SERIES_KEY, F.lit("ledger"))


def train_forecaster(
    spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, store: ModelStore | None = None, retrain: bool = False, inputs: Inputs | None = None
) -> dict:
    """Fit the trend model and its macro adjustment; both are saved."""
    store = store or model_store(spark, root, as_of)
    if not retrain and store.current_path(FORECASTER):
        return store.info(FORECASTER)
    series = _ledger_series(inputs.ledger if inputs else Ledger(spark, root, as_of)).persist()
    try:
        params = fc.fit_trend_models(series, (SERIES_KEY,)).persist()
        fitted = params.collect()
        if not fitted:
            return {"model_name": FORECASTER, "outcome": "skipped", "r2": None, "training_rows": series.count()}
        p = fitted[0]
        info = {
            "model_name": FORECASTER,
            "outcome": "trained",
            "r2": round(float(p["r2"]), 4),
            "training_rows": int(p["months"]),
            "trained_at": datetime.now().isoformat(),
        }
        path = store.new_model_path(FORECASTER)
        params.write.parquet(path + "/params")
        adjust, used = fc.fit_macro_adjustment(fc.residuals(series, params, (SERIES_KEY,)))
        info["macro_rows"] = used
        if adjust is not None:
            # A model of some hundred numbers: it fits into its own description.
            store.publish(MACRO_MODEL, store.new_model_path(MACRO_MODEL), {"rows": used, **vars(adjust)})
        store.publish(FORECASTER, path, info)
        store.upsert_metadata(
            {
                "model_name": FORECASTER,
                "trained_at": datetime.now(),
                "accuracy": info["r2"],
                "training_rows": info["training_rows"],
                "feature_count": 3,
                "engine_version": clf.engine_version(),
            }
        )
        store.register(FORECASTER, info)
        return info
    finally:
        series.unpersist()


def forecaster_metadata(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    info = train_forecaster(spark, root, as_of)
    schema = "model_name string, r2 double, training_rows int"
    rows = [(FORECASTER, info.get("r2"), info.get("training_rows"))] if info.get("outcome") == "trained" else []
    return spark.createDataFrame(rows, schema)


def trend_residuals(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    store = model_store(spark, root, as_of)
    train_forecaster(spark, root, as_of, store)
    path = store.current_path(FORECASTER)
    led = Ledger(spark, root, as_of)
    if path is None:
        return spark.createDataFrame([], "ds date, y double, yhat double, residual double, mean_y double")
    params = spark.read.parquet(path + "/params")
    return fc.residuals(_ledger_series(led), params, (SERIES_KEY,)).select("ds", "y", "yhat", "residual", "mean_y")


FORECAST_SCHEMA = "forecast_month date, scenario string, forecast_revenue decimal(18,2), lower_bound decimal(18,2), upper_bound decimal(18,2)"


def scenario_forecast(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Forecast of a model trained on this ledger; see :func:`outlook`."""
    store = model_store(spark, root, as_of)
    train_forecaster(spark, root, as_of, store)
    return outlook(Ledger(spark, root, as_of), store)


def outlook(led: Ledger, store: ModelStore) -> DataFrame:
    """12 months x Base, Stress and Upside: forecast and bounds, clipped at 0; no rows without a saved model."""
    spark, path = store.spark, store.current_path(FORECASTER)
    if path is None:
        return spark.createDataFrame([], FORECAST_SCHEMA)
    params = spark.read.parquet(path + "/params")
    mean_y = params.select("mean_y").first()[0]
    saved = store.info(MACRO_MODEL)
    adjust = fc.MacroAdjustment(**{k: v for k, v in saved.items() if k != "rows"}) if saved else None
    # Three scenario rows: small and bounded, so they are attached as literals.
    adjustments = [
        (r["scenario"], mean_y * adjust.predict([r[c] for c in fc.MACRO_FEATURES]) if adjust else 0.0)
        for r in macro.macro_scenarios(macro.latest_macro(led.macro)).collect()
    ]
    months = params.select(SERIES_KEY, fc.months_after(led.as_of).alias("ds"))
    base = fc.predict_trend(params, months, (SERIES_KEY,))
    scen_col = F.explode(
        F.array(*[F.struct(F.lit(n).alias("scenario"), F.lit(a).alias("adjustment")) for n, a in adjustments])
    ).alias("_s")
    out = base.select("ds", "yhat", "lower", "upper", scen_col)
    f = F.greatest(F.col("yhat") + F.col("_s.adjustment"), F.lit(0.0))
    h = (F.col("upper") - F.col("lower")) / 2.0
    money = "decimal(18,2)"
    return out.select(
        F.col("ds").alias("forecast_month"),
        F.col("_s.scenario").alias("scenario"),
        F.bround(f, 2).cast(money).alias("forecast_revenue"),
        F.bround(F.greatest(f - h, F.lit(0.0)), 2).cast(money).alias("lower_bound"),
        F.bround(f + h, 2).cast(money).alias("upper_bound"),
    )


def scenario_matrix(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    fcst = scenario_forecast(spark, root, as_of)
    wide = fcst.groupBy("forecast_month").pivot("scenario", ["Base", "Stress", "Upside"]).agg(F.sum("forecast_revenue"))
    return wide.select(
        "forecast_month",
        F.col("Base").cast("decimal(18,2)").alias("base"),
        F.col("Stress").cast("decimal(18,2)").alias("stress"),
        F.col("Upside").cast("decimal(18,2)").alias("upside"),
    )


def forecast_band(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    fcst = scenario_forecast(spark, root, as_of).filter(F.col("scenario") == "Base")
    return fcst.groupBy("forecast_month").agg(
        F.sum("lower_bound").cast("decimal(28,2)").alias("lower_bound"),
        F.sum("forecast_revenue").cast("decimal(28,2)").alias("forecast_revenue"),
        F.sum("upper_bound").cast("decimal(28,2)").alias("upper_bound"),
    )


def actual_vs_forecast(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    led = Ledger(spark, root, as_of)
    detail = marts.invoice_detail(led.invoices, led.customers, led.as_of)
    actual = detail.groupBy(F.trunc("invoice_date", "month").alias("month")).agg(
        F.sum("amount").cast("decimal(28,2)").alias("actual_revenue")
    )
    base = scenario_forecast(spark, root, as_of).filter(F.col("scenario") == "Base").groupBy(
        F.col("forecast_month").alias("month")
    ).agg(F.sum("forecast_revenue").cast("decimal(18,2)").alias("forecast_revenue"))
    return actual.join(base, "month", "full_outer")


def next_month_forecast(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    fcst = scenario_forecast(spark, root, as_of).filter(
        (F.col("scenario") == "Base") & (F.col("forecast_month") > F.lit(as_of).cast("date"))
    )
    return fcst.agg(
        F.min("forecast_month").alias("forecast_month"),
        F.min_by("forecast_revenue", "forecast_month").alias("forecast_revenue"),
    )


def forecast_sentences(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return insights.forecast_insights(scenario_forecast(spark, root, as_of))


def country_forecasts(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One trend model per customer country (NULL its own series), 12 months ahead."""
    led = Ledger(spark, root, as_of)
    work_root(spark)
    # Countries x months: small, and read twice (the listing and the fit).
    series = features.revenue_series(led.invoices, led.customers, led.macro, by=("country",)).checkpoint()
    skipped = fc.short_series(series, ("country",))
    # One row per country at most; listed so a missing forecast is explained.
    log.info("countries without a forecast (under %d months): %s", fc.MIN_MONTHS, [tuple(r) for r in skipped.collect()])
    params = fc.fit_trend_models(series, ("country",))
    months = params.select("country", fc.months_after(led.as_of).alias("ds"))
    pred = fc.predict_trend(params, months, ("country",))
    f = F.greatest(F.col("yhat"), F.lit(0.0))
    return pred.select(
        "country",
        F.col("ds").alias("forecast_month"),
        f.alias("forecast_revenue"),
        F.least(F.greatest(F.col("lower"), F.lit(0.0)), f).alias("lower_bound"),
        F.greatest(F.col("upper"), f).alias("upper_bound"),
    )


def forecast_backtest(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, months: int = 18) -> DataFrame:
    """How far country forecasts made at each of the last ``months`` month ends missed, by months ahead.

    The forecasts reach back from the month before ``as_of``. Each is made from
    the months up to its own date, so a later month never changes it.
    """
    led = Ledger(spark, root, as_of)
    work_root(spark)
    # Countries x months: small, and read by the fits and by the comparison.
    series = features.revenue_series(led.invoices, led.customers, led.macro, by=("country",)).select("country", "ds", "y").checkpoint()
    return fc.backtest(series, ("country",), led.as_of, months)


def customer_forecasts(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One trend model per customer with at least six months of invoices, 12 months ahead.

    Each customer's series is one group of a grouped ``applyInPandas``, so
    many customers fit in parallel; customers with shorter histories are
    left out.
    """
    led = Ledger(spark, root, as_of)
    # Summed before the join, so the largest customer is one row a month there.
    monthly = led.invoices.groupBy("customer_id", F.trunc("invoice_date", "month").alias("ds")).agg(
        F.sum("amount").cast("double").alias("y")
    )
    series = monthly.join(led.customers.select("customer_id"), "customer_id", "left_semi")
    params = fc.fit_trend_models(series, ("customer_id",))
    pred = fc.predict_trend(params, fc.next_months(led.as_of), ("customer_id",))
    f = F.greatest(F.col("yhat"), F.lit(0.0))
    return pred.select(
        "customer_id",
        F.col("ds").alias("forecast_month"),
        f.alias("forecast_revenue"),
        F.least(F.greatest(F.col("lower"), F.lit(0.0)), f).alias("lower_bound"),
        F.greatest(F.col("upper"), f).alias("upper_bound"),
    )


def pooled_macro_adjustment(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Fit the macro adjustment pooled over per-country series; report the fit."""
    led = Ledger(spark, root, as_of)
    work_root(spark)
    # Countries x months: small, and read by the fit and by the residuals.
    series = features.revenue_series(led.invoices, led.customers, led.macro, by=("country",)).checkpoint()
    params = fc.fit_trend_models(series, ("country",)).checkpoint()
    model, used = fc.fit_macro_adjustment(fc.residuals(series, params, ("country",)))
    schema = (
        "model_name string, series_count bigint, training_rows bigint, rmse_scaled double, "
        "importance_bank_rate double, importance_cpi double, importance_sector_index double"
    )
    fit = (model.rmse, *model.importances) if model else (None,) * 4
    return spark.createDataFrame([(MACRO_MODEL, params.count(), used, *fit)], schema)


# -- anomaly detector ------------------------------------------------------


def train_detector(
    spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, store: ModelStore | None = None, retrain: bool = False, inputs: Inputs | None = None
) -> dict:
    """Grow the isolation forest on all invoices and fix the 5% flag cut-off."""
    store = store or model_store(spark, root, as_of)
    if not retrain and store.current_path(DETECTOR):
        return store.info(DETECTOR)
    rows = features.anomaly_rows((inputs or Inputs(Ledger(spark, root, as_of))).features).persist()
    try:
        n = rows.count()
        if n == 0:
            return {"model_name": DETECTOR, "outcome": "skipped", "flagged_share": None, "training_rows": 0}
        settings = iso.ForestSettings()
        forest = iso.fit_forest(rows, ANOMALY_FEATURES, settings=settings)
        scores = iso.anomaly_scores(rows, forest, ANOMALY_FEATURES).persist()
        cut = iso.cutoff(scores, settings.contamination)
        share = scores.agg(F.avg((F.col("score") < cut).cast("double"))).first()[0]
        scores.unpersist()
        info = {
            "model_name": DETECTOR,
            "outcome": "trained",
            "flagged_share": round(float(share), 4),
            "training_rows": n,
            "cutoff": cut,
            "trained_at": datetime.now().isoformat(),
        }
        path = store.new_model_path(DETECTOR)
        iso.save_forest(spark, forest, path + "/forest")
        store.publish(DETECTOR, path, info)
        store.upsert_metadata(
            {
                "model_name": DETECTOR,
                "trained_at": datetime.now(),
                "accuracy": info["flagged_share"],
                "training_rows": n,
                "feature_count": len(ANOMALY_FEATURES),
                "engine_version": clf.engine_version(),
            }
        )
        store.register(DETECTOR, info)
        return info
    finally:
        rows.unpersist()


def detector_metadata(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    info = train_detector(spark, root, as_of)
    schema = "model_name string, flagged_share double, training_rows int"
    rows = [(DETECTOR, info.get("flagged_share"), info.get("training_rows"))] if info.get("outcome") == "trained" else []
    return spark.createDataFrame(rows, schema)


FLAG_SCHEMA = "invoice_id string, anomaly_score decimal(8,4), is_anomaly boolean, anomaly_reason string"


def flag_anomalies(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, days: int = 600, amount_threshold: float = 20_000.0) -> DataFrame:
    """Flags of a detector trained on this ledger; see :func:`anomaly_flags`."""
    store = model_store(spark, root, as_of)
    train_detector(spark, root, as_of, store)
    return anomaly_flags(Inputs(Ledger(spark, root, as_of)), store, days, amount_threshold)


def anomaly_flags(inputs: Inputs, store: ModelStore, days: int = 600, amount_threshold: float = 20_000.0) -> DataFrame:
    """Score recent invoices with the saved forest; flag those below the cut-off. No rows without a saved forest."""
    spark, path = store.spark, store.current_path(DETECTOR)
    if path is None:
        return spark.createDataFrame([], FLAG_SCHEMA)
    cut = float(store.info(DETECTOR)["cutoff"])
    forest = iso.load_forest(spark, path + "/forest")
    recent = features.anomaly_rows(features.recent_rows(inputs.features, inputs.ledger.as_of, days))
    scored = iso.anomaly_scores(recent, forest, ANOMALY_FEATURES, keep_features=True)
    flagged = F.col("score") < F.lit(cut)
    return scored.select(
        "invoice_id",
        F.round(F.col("score"), 4).cast("decimal(8,4)").alias("anomaly_score"),
        flagged.alias("is_anomaly"),
        anomaly_reason(
            flagged,
            F.col("amount"),
            F.col("customer_historical_overdue_rate"),
            F.col("payment_terms_days"),
            amount_threshold,
        ).alias("anomaly_reason"),
    )


def scoring_summary(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Label balance, predictions per tier and anomalies flagged, one row per metric."""
    led = Ledger(spark, root, as_of)
    labels = features.training_rows(Inputs(led).features, led.as_of).agg(F.avg(F.col("label").cast("double"))).first()[0]
    tiers = {r["risk_tier"]: r["n"] for r in score_overdue(spark, root, as_of).groupBy("risk_tier").agg(F.count(F.lit(1)).alias("n")).collect()}
    flags = flag_anomalies(spark, root, as_of).agg(
        F.count_if("is_anomaly").alias("flagged"), F.count(F.lit(1)).alias("scored")
    ).first()
    rows = [
        ("label_overdue_share", labels),
        ("tier_Low", float(tiers.get("Low", 0))),
        ("tier_Medium", float(tiers.get("Medium", 0))),
        ("tier_High", float(tiers.get("High", 0))),
        ("anomalies_flagged", float(flags["flagged"] or 0)),
        ("anomaly_share", (flags["flagged"] / flags["scored"]) if flags["scored"] else None),
    ]
    return spark.createDataFrame(rows, T.StructType([T.StructField("metric", T.StringType()), T.StructField("value", T.DoubleType())]))


# -- weekly and daily jobs -------------------------------------------------


def run_training(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, retrain: bool = False, inputs: Inputs | None = None) -> DataFrame:
    """Train the three models on one set of features; one failing does not stop the others."""
    store = model_store(spark, root, as_of)
    if inputs is None and (retrain or not all(store.current_path(name) for name in MODELS)):
        inputs = Inputs(Ledger(spark, root, as_of)).derived_once()
    jobs = [
        (CLASSIFIER, train_classifier, "auc_roc"),
        (FORECASTER, train_forecaster, "r2"),
        (DETECTOR, train_detector, "flagged_share"),
    ]
    rows = []
    for name, job, metric in jobs:
        start = time.monotonic()
        try:
            info = job(spark, root, as_of, store, retrain, inputs)
            rows.append((name, info.get("outcome", "trained"), info.get(metric)))
        except Exception:  # a failed model is reported, not fatal
            log.exception("training %s failed", name)
            rows.append((name, "failed", None))
        log.info("%s finished in %.1fs", name, time.monotonic() - start)
    return spark.createDataFrame(rows, "model_name string, outcome string, metric double")


def run_scoring(
    spark: SparkSession,
    root: str,
    as_of=DEFAULT_AS_OF,
    inputs: Inputs | None = None,
    output: TableStore | None = None,
    scored_at: datetime | None = None,
) -> DataFrame:
    """Replace predictions, forecast and anomaly flags; report rows written.

    The job loads the models that were saved last and trains none. A missing
    classifier fails it before anything is written. A missing forecaster or
    detector, or any empty output, keeps the old table and reports 0 rows. Rows
    that break a table's contract are quarantined. The tables switch together. They are written to ``output``, by default the
    model store's own tables.
    """
    start = time.monotonic()
    store = model_store(spark, root, as_of).latest()
    saved_classifier(store)
    inputs = inputs or Inputs(Ledger(spark, root, as_of)).derived_once()
    at = F.lit(scored_at or datetime.now().astimezone())
    counts = write_checked(
        output or store.tables,
        {
            "ml_invoice_predictions": predictions(inputs, store).withColumn("scored_at", at),
            "ml_revenue_forecast": outlook(inputs.ledger, store).withColumn("generated_at", at),
            "ml_anomaly_flags": anomaly_flags(inputs, store).withColumn("flagged_at", at),
        },
    )
    log.info("scoring finished in %.1fs: %s", time.monotonic() - start, counts)
    return spark.createDataFrame(list(counts.items()), "table_name string, rows_written bigint")


# -- how well past models would have done ----------------------------------

HISTORY_FEATURES = {
    "prior_invoice_count": 0,
    "prior_settled_count": 0,
    "prior_avg_days_to_pay": 0,
    "prior_late_share": 0,
    "days_since_last_payment": 999,
}
PAST_FEATURES = ["amount", "payment_terms_days", "invoice_month", "invoice_quarter", "bank_rate", "cpi", "sector_index", *HISTORY_FEATURES]
BACKTEST_SCHEMA = "quarter_start date, training_rows bigint, test_rows bigint, late_share double, auc_roc double, accuracy double"


def known_outcomes(ledger: Ledger) -> DataFrame:
    """Invoices whose lateness is known, with features that were known on the invoice date.

    Label 1 means settled after the due date, or overdue now.
    """
    settled = settlements.days_to_pay(ledger.invoices, settlements.payment_links(ledger.payments_with_lines))
    history = settlements.history_at_invoice(ledger.invoices, settled, ledger.payments)
    history = history.select("invoice_id", *[F.coalesce(c, F.lit(v)).cast("double").alias(c) for c, v in HISTORY_FEATURES.items()])
    base = Inputs(ledger).features.select(
        "invoice_id", "invoice_date", "due_date", "status", *[F.coalesce(c, F.lit(0)).cast("double").alias(c) for c in PAST_FEATURES if c not in HISTORY_FEATURES]
    )
    late = F.when((F.col("days_late") > 0) | (F.col("status") == "Overdue"), 1).when(F.col("days_late") <= 0, 0)
    rows = base.join(settled.select("invoice_id", "days_late"), "invoice_id", "left").withColumn("label", late)
    return rows.filter("label IS NOT NULL").join(history, "invoice_id").select("invoice_id", "invoice_date", "due_date", "label", *PAST_FEATURES)


def backtest_classifier(
    spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, quarters: int = 4, params: clf.BoostingParams = clf.BoostingParams()
) -> DataFrame:
    """Overdue prediction in past quarters, each by a model trained on invoices due before the quarter.

    The quarters end with the last one that ended at least a quarter before
    ``as_of``, so that their invoices had time to be paid.
    """
    ledger = Ledger(spark, root, as_of).stage_once("invoices", "payments")
    rows = known_outcomes(ledger).checkpoint()
    day = ledger.as_of + timedelta(days=1)
    index = day.year * 4 + (day.month - 1) // 3 - 1 - quarters

    def outcome(i: int) -> tuple:
        start, end = (date(q // 4, q % 4 * 3 + 1, 1) for q in (i, i + 1))
        known = rows.filter((F.col("invoice_date") < F.lit(start)) & (F.col("due_date") < F.lit(start)))
        asked = rows.filter((F.col("invoice_date") >= F.lit(start)) & (F.col("invoice_date") < F.lit(end)))
        training_rows = known.count()
        test_rows, late_share = asked.agg(F.count(F.lit(1)), F.avg("label")).first()
        auc = accuracy = None
        if training_rows >= clf.MIN_TRAINING_ROWS and test_rows:
            model = clf.boosted_trees(clf.with_features(known, PAST_FEATURES), training_rows, len(PAST_FEATURES), params)
            auc, accuracy = clf.holdout_metrics(model, clf.with_features(asked, PAST_FEATURES))
        return start, training_rows, test_rows, late_share, *(None if m is None else round(m, 4) for m in (auc, accuracy))

    # Boosting runs many short jobs, so the quarters share the cluster.
    with ThreadPoolExecutor(quarters) as pool:
        found = list(pool.map(outcome, range(index, index + quarters)))
    return spark.createDataFrame(found, BACKTEST_SCHEMA)
