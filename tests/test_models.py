"""Model properties: planted signals are recovered, small inputs are skipped."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerflow.models import classifier as clf
from ledgerflow.models import forecast as fc
from ledgerflow.models import isolation as iso
from ledgerflow.models.shapley import feature_contributions, load_trees
from ledgerflow.operators.features import CLASSIFIER_FEATURES


def _labelled(spark, n, seed=7):
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        vals = rng.normal(size=len(CLASSIFIER_FEATURES)).tolist()
        label = 1 if vals[3] > 0.3 else 0  # only the overdue-rate feature carries the signal
        rows.append((f"{i:05d}", *vals, label))
    schema = "invoice_id string, " + ", ".join(f"{c} double" for c in CLASSIFIER_FEATURES) + ", label int"
    return spark.createDataFrame(rows, schema)


def test_classifier_skips_small_input(spark):
    assert not clf.fit_overdue_classifier(_labelled(spark, 49)).trained


def test_classifier_finds_planted_signal(spark, tmp_path):
    # Fewer trees than the production default keep this test quick; the
    # planted signal is found either way.
    res = clf.fit_overdue_classifier(_labelled(spark, 2000), clf.BoostingParams(trees=20))
    assert res.trained and res.auc_roc > 0.95
    path = str(tmp_path / "model")
    res.model.write().save(path)
    rows = clf.assemble(_labelled(spark, 200, seed=9))
    contrib = feature_contributions(rows, load_trees(spark, path))
    top = np.array([np.argmax(np.abs(r["contributions"])) for r in contrib.collect()])
    assert np.mean(top == 3) > 0.9
    mllib = clf.probability(res.model.__class__.load(path), rows).select("invoice_id", "margin")
    joined = contrib.join(mllib.withColumnRenamed("margin", "m"), "invoice_id")
    worst = joined.agg(F.max(F.abs(F.col("margin") - F.col("m")))).first()[0]
    assert worst < 1e-9


def test_forecaster_recovers_trend_and_season(spark):
    months = [date(2020 + (i // 12), i % 12 + 1, 1) for i in range(48)]
    y = [1000 + 20 * i + 150 * np.sin(2 * np.pi * i / 12) for i in range(48)]
    series = spark.createDataFrame([("s", d, float(v)) for d, v in zip(months, y)], "series string, ds date, y double")
    params = fc.fit_trend_models(series, ("series",)).first()
    assert params["r2"] > 0.9
    short = series.filter(F.col("ds") < date(2020, 6, 1))
    assert fc.fit_trend_models(short, ("series",)).count() == 0


def test_forecast_band_is_ordered(spark):
    months = [date(2021 + (i // 12), i % 12 + 1, 1) for i in range(36)]
    rng = np.random.default_rng(3)
    series = spark.createDataFrame([("s", d, float(500 + 10 * i + rng.normal(0, 30))) for i, d in enumerate(months)], "series string, ds date, y double")
    params = fc.fit_trend_models(series, ("series",))
    ahead = params.select("series", fc.months_after(date(2023, 12, 31)).alias("ds"))
    out = fc.predict_trend(params, ahead, ("series",)).collect()
    assert len(out) == 12
    assert all(r["lower"] <= r["yhat"] <= r["upper"] for r in out)


def test_isolation_forest_flags_planted_outliers(spark):
    rng = np.random.default_rng(11)
    cluster = rng.normal(0, 1, size=(2000, 5))
    far = rng.normal(0, 1, size=(10, 5)) + 12
    rows = [(f"c{i:05d}", *map(float, v)) for i, v in enumerate(cluster)] + [(f"far{i}", *map(float, v)) for i, v in enumerate(far)]
    feats = ["a", "b", "c", "d", "e"]
    df = spark.createDataFrame(rows, "invoice_id string, " + ", ".join(f"{c} double" for c in feats))
    forest = iso.fit_forest(df, feats)
    scores = iso.anomaly_scores(df, forest, feats).cache()
    cut = iso.cutoff(scores)
    flagged = {r["invoice_id"] for r in scores.filter(F.col("score") < cut).collect()}
    assert {f"far{i}" for i in range(10)} <= flagged
    assert 0.04 <= len(flagged) / 2010 <= 0.06


def test_saved_models_follow_the_landed_files(spark, tmp_path):
    import shutil

    from ledgerflow.models.store import ModelStore

    from .conftest import data_dir

    landing = tmp_path / "landing"
    landing.mkdir()
    for name in ("customer_records", "invoice_records", "payment_records", "macro_monthly", "rate_payloads", "account_map"):
        shutil.copyfile(f"{data_dir('sf0.001')}/{name}.parquet", landing / f"{name}.parquet")
    a = ModelStore.for_ledger(spark, str(landing), "2025-06-30")
    b = ModelStore.for_ledger(spark, str(landing), "2025-06-30")
    assert a.tag == b.tag and a.root == b.root
    assert ModelStore.for_ledger(spark, str(landing), "2025-05-31").tag != a.tag
    extra = spark.read.parquet(str(landing / "invoice_records.parquet")).limit(1)
    extra.write.mode("append").parquet(str(tmp_path / "more.parquet"))
    # Newly landed invoices replace the file the models were trained on.
    shutil.copy(next((tmp_path / "more.parquet").glob("*.parquet")), landing / "invoice_records.parquet")
    c = ModelStore.for_ledger(spark, str(landing), "2025-06-30")
    assert c.tag != a.tag and c.root == a.root


def test_short_series_are_listed(spark):
    series = spark.createDataFrame(
        [("CA", date(2024, m, 1), 1.0) for m in range(1, 4)] + [("US", date(2024, m, 1), 1.0) for m in range(1, 9)],
        "country string, ds date, y double",
    )
    assert [tuple(r) for r in fc.short_series(series, ("country",)).collect()] == [("CA", 3)]


def test_path_lengths_equal_a_walk_from_node_to_node():
    rng = np.random.default_rng(7)
    x = rng.normal(size=(300, 3)).round(1)
    names = ("feature", "threshold", "left", "right", "size")
    forest = [{k: np.array(v) for k, v in zip(names, iso.grow_tree(x[:rows], rng, 6), strict=True)} for rows in (1, 40, 256)]

    def length(row, tree):
        node, depth = 0, 0
        while tree["feature"][node] >= 0:
            left = row[tree["feature"][node]] < tree["threshold"][node]
            node, depth = tree["left" if left else "right"][node], depth + 1
        return depth + float(iso.average_path(tree["size"][node]))

    assert iso.path_lengths(x, forest).tolist() == pytest.approx([sum(length(row, t) for t in forest) / 3 for row in x])
