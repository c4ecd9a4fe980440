"""Reports on model outputs and the daily jobs, on scores, forecasts and ledgers made up for the tests."""

from datetime import date, datetime, timezone
from decimal import Decimal
from functools import partial

import pytest
from pyspark.sql import functions as F

from ledgerflow.models import classifier as clf
from ledgerflow.models.store import ModelStore
from ledgerflow.operators import marts, risk
from ledgerflow.operators.measures import Slicers
from ledgerflow.plans import modeling, refresh
from ledgerflow.sources.store import TableStore

from .conftest import data_dir

FORECAST = [
    (date(2025, month, 1), scenario, Decimal(revenue), Decimal(revenue - 10), Decimal(revenue + 10))
    for month, revenues in ((6, (50, 40, 70)), (7, (100, 80, 130)), (8, (200, 150, 260)))
    for scenario, revenue in zip(("Base", "Stress", "Upside"), revenues)
]


@pytest.fixture()
def fixed_forecast(spark, monkeypatch):
    monkeypatch.setattr(modeling, "scenario_forecast", lambda *_: spark.createDataFrame(FORECAST, modeling.FORECAST_SCHEMA))


def test_forecast_reports(spark, fixed_forecast):
    matrix = {r.forecast_month.month: (r.base, r.stress, r.upside) for r in modeling.scenario_matrix(spark, "").collect()}
    assert matrix == {6: (50, 40, 70), 7: (100, 80, 130), 8: (200, 150, 260)}
    band = {r.forecast_month.month: (r.lower_bound, r.forecast_revenue, r.upper_bound) for r in modeling.forecast_band(spark, "").collect()}
    assert band == {6: (40, 50, 60), 7: (90, 100, 110), 8: (190, 200, 210)}
    assert tuple(modeling.next_month_forecast(spark, "", "2025-06-30").first()) == (date(2025, 7, 1), 100)
    assert tuple(modeling.forecast_sentences(spark, "").first()) == (
        "Base scenario projects $350 over 12 months",
        "Stress vs Upside variance: $190",
    )


def test_billed_and_forecast_revenue_share_an_axis(spark, fixed_forecast):
    found = {r.month: (r.actual_revenue, r.forecast_revenue) for r in modeling.actual_vs_forecast(spark, data_dir("sf0.001")).collect()}
    led = modeling.Ledger(spark, data_dir("sf0.001"))
    detail = marts.invoice_detail(led.invoices, led.customers, led.as_of)
    billed = {r.month: r.amount for r in detail.groupBy(F.trunc("invoice_date", "month").alias("month")).agg(F.sum("amount").alias("amount")).collect()}
    forecast = {date(2025, 6, 1): 50, date(2025, 7, 1): 100, date(2025, 8, 1): 200}
    assert found == {month: (billed.get(month), forecast.get(month)) for month in billed.keys() | forecast}


def test_predictions_from_fixed_margins(spark, monkeypatch):
    names = clf.CLASSIFIER_FEATURES
    pushed = [0.0] * len(names)
    pushed[names.index("amount")] = -2.0
    explained = spark.createDataFrame(
        [("1", "A", Decimal("3650.00"), 0.0, pushed), ("2", "B", Decimal("10.00"), 2.0, pushed), ("3", "B", Decimal("10.00"), -2.0, pushed)],
        "invoice_id string, customer_id string, balance decimal(18,2), margin double, contributions array<double>",
    )
    monkeypatch.setattr(modeling, "_explained_candidates", lambda *_: explained)
    macro = spark.createDataFrame([(date(2025, 6, 1), Decimal("0.0500"), None, None)], "indicator_date date, bank_rate decimal(5,4), cpi double, sector_index double")
    ledger = type("FixedLedger", (), {"macro": macro})()
    found = {r.invoice_id: tuple(r)[2:] for r in modeling.predictions(modeling.Inputs(ledger), None).collect()}
    phrase = found["1"][2]
    assert phrase and found == {
        "1": (Decimal("0.5000"), "Medium", phrase, 30, Decimal("0.50")),
        "2": (Decimal("0.9820"), "High", phrase, 58, Decimal("0.00")),
        "3": (Decimal("0.0180"), "Low", phrase, 0, Decimal("0.00")),
    }


def test_scoring_summary_counts_given_scores(spark, monkeypatch):
    scores = spark.createDataFrame([("High",), ("High",), ("Low",)], "risk_tier string")
    flags = spark.createDataFrame([(True,), (False,), (False,), (False,)], "is_anomaly boolean")
    monkeypatch.setattr(modeling, "score_overdue", lambda *_: scores)
    monkeypatch.setattr(modeling, "flag_anomalies", lambda *_: flags)
    found = {r.metric: r.value for r in modeling.scoring_summary(spark, data_dir("sf0.001")).collect()}
    assert 0 < found.pop("label_overdue_share") < 1
    assert found == {"tier_Low": 1.0, "tier_Medium": 0.0, "tier_High": 2.0, "anomalies_flagged": 1.0, "anomaly_share": 0.25}


def test_anomaly_reasons_in_order(spark):
    rows = [(True, 20_000.01, 0.9, 90), (True, 20_000.0, 0.51, 90), (True, 1.0, 0.5, 61), (True, 1.0, 0.5, 60), (False, 1e9, 1.0, 99)]
    df = spark.createDataFrame(rows, "flagged boolean, amount double, rate double, terms int")
    reasons = [r[0] for r in df.select(modeling.anomaly_reason(*[F.col(c) for c in df.columns])).collect()]
    assert [r and r.split()[0] for r in reasons] == ["Invoice", "Customer", "Unusually", "Statistical", None]


def test_metadata_is_replaced_and_the_registry_keeps_the_latest(spark, tmp_path, monkeypatch):
    store = ModelStore(spark, str(tmp_path / "models"))
    for auc in (0.5, 0.81236):
        store.upsert_metadata({"model_name": modeling.CLASSIFIER, "auc_roc": auc, "training_rows": 60})
        store.upsert_metadata({"model_name": "other", "accuracy": 0.1})
        store.register(modeling.CLASSIFIER, {"auc": auc})
    rows = {r.model_name: (r.auc_roc, r.accuracy, r.training_rows) for r in store.metadata().collect()}
    assert rows == {modeling.CLASSIFIER: (0.8124, None, 60), "other": (None, 0.1, None)}
    assert [r.info for r in store.registry().collect()] == [{"auc": "0.81236"}]
    monkeypatch.setattr(modeling, "model_store", lambda *_: store)
    monkeypatch.setattr(modeling, "train_classifier", lambda *_: {})
    card = modeling.model_accuracy_card(spark, "").first()
    assert card.model_accuracy == 0.8124 and card.insight.startswith("✓ High")


def test_slicers_reach_every_table_through_its_links(spark):
    facts = spark.createDataFrame(
        [
            ("1", date(2025, 1, 1), "Open", "High", Decimal(10)),
            ("2", date(2025, 1, 1), "Open", None, Decimal(20)),  # never scored
            ("3", date(2024, 1, 1), "Open", "High", Decimal(40)),
            ("4", date(2025, 1, 1), "Overdue", "High", Decimal(-80)),
        ],
        "invoice_id string, invoice_date date, status string, risk_tier string, balance decimal(18,2)",
    )
    owed = facts.filter("balance > 0").select("invoice_id")
    months = spark.createDataFrame([(date(2025, 1, 1), "Stress", 5), (date(2025, 1, 1), "Base", 6), (date(2023, 1, 1), "Stress", 7)], "m date, scenario string, v int")
    slicers = Slicers(date(2025, 1, 1), date(2025, 12, 31), ("Open", "Overdue"), ("High",), ("Stress",))
    found = risk.sliced_tables(
        facts,
        {"detail": facts, "owed": owed, "unknown": spark.createDataFrame([("9",)], "invoice_id string")},
        {"forecast": (months, "m", "v"), "cash": (months.drop("scenario"), "m", "v")},
        slicers,
    )
    assert {r.table_name: (r.row_count, r.total) for r in found.collect()} == {
        "detail": (2, -70),
        "owed": (1, 10),
        "unknown": (0, None),
        "forecast": (1, 5),
        "cash": (2, 11),
    }


@pytest.fixture()
def small_models(monkeypatch):
    monkeypatch.setattr(clf, "fit_overdue_classifier", partial(clf.fit_overdue_classifier, params=clf.BoostingParams(trees=3)))


def test_daily_refresh_and_report_tables(spark, tmp_path, monkeypatch, small_models):
    landing, store = data_dir("sf0.001"), TableStore(spark, str(tmp_path / "daily"))
    models = ModelStore(spark, str(tmp_path / "models"))
    monkeypatch.setattr(modeling, "model_store", lambda *_: models)
    with pytest.raises(FileNotFoundError):
        modeling.run_scoring(spark, landing)

    def refreshed(at):
        return {r.table_name: (r.row_count, r.last_loaded, r.is_current) for r in refresh.run_daily_refresh(spark, landing, at.date(), store, at).collect()}

    first = datetime(2025, 6, 29, 5, tzinfo=timezone.utc)
    tables = refreshed(first)
    assert set(tables) == set(refresh.REFRESHED) and all(current for *_, current in tables.values())
    assert tables == refreshed(first)
    assert tables["ml_revenue_forecast"][0] == 36

    # The next day, scoring stops before its tables switch.
    def stop(*_):
        raise RuntimeError("made up for the test")

    monkeypatch.setattr(modeling, "anomaly_flags", stop)
    after = refreshed(datetime(2025, 6, 30, 5, tzinfo=timezone.utc))
    for name in refresh.REFRESHED:
        if name.startswith("ml_"):
            assert after[name] == (*tables[name][:2], False)
        else:
            assert after[name][1] > tables[name][1] and after[name][2]

    report = TableStore(spark, str(tmp_path / "report"))
    published = {r.table_name: (r.row_count, r.unmatched_rows) for r in refresh.publish_report_model(spark, landing, store=report).collect()}
    assert published["Date"] == (2191, 0) and published["ml_model_metadata"] == (3, 0)
    known = report.read("vw_invoice_detail").select("invoice_id")
    orphans = report.read("ml_invoice_predictions").join(known, "invoice_id", "left_anti").count()
    assert published["ml_invoice_predictions"][1] == orphans
    assert all(report.read(name).count() == rows for name, (rows, _) in published.items())
