"""Output rows that break their table's contract are quarantined with the reason; the rows are made up for the tests."""

from datetime import date
from decimal import Decimal

from ledgerflow.plans.outputs import held_back, write_checked
from ledgerflow.sources.store import TableStore, work_root


def test_bad_rows_are_held_back_and_good_ones_written(spark):
    store = TableStore(spark, f"{work_root(spark)}/output-contract-test")
    month = date(2025, 1, 1)
    forecast = spark.createDataFrame(
        [
            (month, "Base", 1.005, 0.0, 2.0),
            (month, "Stress", None, 0.0, 2.0),
            (month, "Upside", 1e17, 0.0, None),
            (month, "A scenario with a long name", 1.0, 0.0, 2.0),
            (month, "Twice", 1.0, 0.0, 2.0),
            (month, "Twice", 1.0, 0.0, 2.0),
            (None, "Base", 1.0, 0.0, 2.0),
        ],
        "forecast_month date, scenario string, forecast_revenue double, lower_bound double, upper_bound double",
    )
    macro = spark.createDataFrame([(month, 12.0)], "indicator_date date, bank_rate double")
    assert write_checked(store, {"ml_revenue_forecast": forecast, "macro_indicators": macro}) == {"ml_revenue_forecast": 1, "macro_indicators": 0}
    assert [(r.scenario, r.forecast_revenue) for r in store.read("ml_revenue_forecast").collect()] == [("Base", Decimal("1.01"))]
    assert not store.exists("macro_indicators")
    rows = held_back(store, ["ml_revenue_forecast", "macro_indicators"]).collect()
    assert {(r.table_name, r.record_key, r.reason): r.rejected_rows for r in rows} == {
        ("ml_revenue_forecast", "2025-01-01 Stress", "missing_value"): 1,
        ("ml_revenue_forecast", "2025-01-01 Upside", "missing_value"): 1,
        ("ml_revenue_forecast", "2025-01-01 Upside", "number_overflow"): 1,
        ("ml_revenue_forecast", "2025-01-01 A scenario with a long name", "text_too_long"): 1,
        ("ml_revenue_forecast", "2025-01-01 Twice", "duplicate_key"): 2,
        ("ml_revenue_forecast", "Base", "missing_value"): 1,
        ("macro_indicators", "2025-01-01", "number_overflow"): 1,
    }
