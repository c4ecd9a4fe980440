"""Forecasts of made-up revenue: the band, the season, past forecasts, and the macro adjustment."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerflow.models import forecast as fc


def month(i: int) -> date:
    return date(2018 + i // 12, i % 12 + 1, 1)


def epoch_days(n: int) -> np.ndarray:
    return np.array([(month(i) - date(1970, 1, 1)).days for i in range(n)], float)


@pytest.mark.parametrize("months", [6, 12, 18, 23, 24, 36])
def test_the_band_holds_four_in_five_months_of_rising_revenue(months):
    rng = np.random.default_rng(months)
    days = epoch_days(months + 12)
    held = []
    for _ in range(150):
        y = 1000 + 40 * np.arange(months + 12) + 100 * rng.standard_normal(months + 12)
        _, low, high = fc.predict_series(fc.fit_series(days[:months], y[:months]), days[months:])
        held.append(np.mean((y[months:] >= low) & (y[months:] <= high)))
    assert 0.74 < np.mean(held) < 0.88


def test_the_season_grows_with_the_trend():
    i, days = np.arange(60), epoch_days(60)
    y = (1000 + 20 * i) * (1 + 0.3 * np.sin(2 * np.pi * i / 12))
    ahead, _, _ = fc.predict_series(fc.fit_series(days[:48], y[:48]), days[48:])
    assert np.abs(ahead / y[48:] - 1).max() < 0.01


def test_backtest_counts_and_knows_only_the_past(spark):
    rng = np.random.default_rng(5)
    rows = [("CA", month(i), float(1000 + 10 * i + rng.normal(0, 30))) for i in range(30) if i != 20]
    rows += [(None, month(i), 500.0 + i) for i in range(22, 30)]
    schema = "country string, ds date, y double"

    def run(data, last, months):
        return {r.horizon_months: tuple(r)[1:] for r in fc.backtest(spark.createDataFrame(data, schema), ("country",), last, months).collect()}

    found = run(rows, date(2020, 6, 30), 10)
    made = range(19, 29)  # places of the months that forecasts are made from
    for horizon in range(1, 13):
        known = {(c, d) for c, d, _ in rows}
        ends = [(c, m) for c, first in (("CA", 5), (None, 27)) for m in made if m >= first]
        want = sum((c, month(m + horizon)) in known and m + horizon <= 29 for c, m in ends)
        assert found[horizon][0] == want
        assert (found[horizon][1] is None) == (want == 0)
    # One forecast from the month before last: its error one month ahead is the same, whatever came after.
    later = rows + [("CA", month(30), 1e9), (None, month(30), 1e9)]
    assert run(later, date(2020, 6, 30), 1) == run(rows, date(2020, 6, 30), 1)


def test_boosting_on_monthly_sums_equals_boosting_on_all_rows(spark):
    rng = np.random.default_rng(8)
    rows = []
    for m in range(30):
        rate, cpi, sector = float(rng.integers(2, 6)) / 100, 150.0 + m // 2, float(rng.integers(90, 110))
        for s in range(int(rng.integers(1, 6))):
            rows.append((f"s{s}", 10.0 * (s + 1), float(rng.normal(100 * (rate > 0.035), 20)), rate, cpi, sector))
    rows += [("s0", 10.0, 5.0, None, 150.0, 100.0), ("s0", 0.0, 5.0, 0.02, 150.0, 100.0)]
    frame = spark.createDataFrame(rows, "s string, mean_y double, residual double, bank_rate double, cpi double, sector_index double")
    model, used = fc.fit_macro_adjustment(frame)
    kept = [r for r in rows if r[3] and r[1]]
    assert used == len(kept) and len(model.trees) == 100

    x, y = np.array([r[3:] for r in kept]), np.array([r[2] / r[1] for r in kept])
    fitted, gains = np.zeros(len(y)), np.zeros(3)
    for _ in range(100):
        tree = fc.grow_tree(x, np.ones(len(y)), y - fitted, 3, gains)
        fitted += 0.05 * np.array([fc.MacroAdjustment([tree], 1.0, [], 0.0).predict(row) for row in x])
    assert np.allclose([model.predict(row) for row in x], fitted)
    assert model.rmse == pytest.approx(np.sqrt(np.mean((y - fitted) ** 2)))
    assert model.importances == pytest.approx((gains / gains.sum()).tolist(), abs=0.01)  # equal splits may change places
    assert fc.fit_macro_adjustment(frame.limit(3)) == (None, 3)
    assert fc.fit_macro_adjustment(frame.filter(F.lit(False))) == (None, 0)


def test_forecasts_of_the_same_months_are_made_where_the_models_are(spark):
    # Made-up revenue: two customers, and one without an id.
    rows = [(c, month(i), float(scale * (100 + 3 * i + i % 5))) for c, scale in (("A", 1), ("B", 7), (None, 2)) for i in range(30)]
    params = fc.fit_trend_models(spark.createDataFrame(rows, "customer_id string, ds date, y double"), ("customer_id",))
    together = fc.predict_trend(params, fc.next_months(date(2020, 6, 30)), ("customer_id",))
    joined = fc.predict_trend(params, params.select("customer_id", fc.months_after(date(2020, 6, 30)).alias("ds")), ("customer_id",))

    def by_key(df):
        return sorted(map(tuple, df.collect()), key=lambda r: (r[0] or "", r[1]))

    assert len(by_key(together)) == 36
    assert by_key(together) == by_key(joined)
    plan = together._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("FlatMapGroupsInPandas") == 1 and "Join" not in plan
