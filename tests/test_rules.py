from datetime import date

import pytest
from pyspark.sql import functions as F

from ledgerflow.functions.text import whole_dollars
from ledgerflow.operators import macro, risk
from ledgerflow.functions.rules import estimated_delay_days, risk_tier
from ledgerflow.sources.landing import local_date
from ledgerflow.sources.macro import rate_observations
from ledgerflow.sources.store import TableStore


def test_tier_and_delay(spark):
    df = spark.createDataFrame([(0.0,), (0.30,), (0.31,), (0.60,), (1.0,)], "p double").select(
        F.col("p").cast("decimal(5,4)").alias("p")
    )
    got = [(r[0], r[1]) for r in df.select(risk_tier(F.col("p")), estimated_delay_days(F.col("p"))).collect()]
    assert got == [("Low", 0), ("Medium", 0), ("Medium", 18), ("High", 36), ("High", 60)]


def test_financing_cost_rounds_half_even(spark):
    df = spark.createDataFrame([(7300.0,)], "b double")
    assert float(df.select(risk.financing_cost(F.col("b"), F.lit(0.05))).first()[0]) == 1.00


def test_scenarios_from_latest(spark):
    m = spark.createDataFrame(
        [(date(2024, 1, 1), 0.05, 150.0, 100.0), (date(2024, 2, 1), None, None, None)],
        "indicator_date date, bank_rate double, cpi double, sector_index double",
    )
    latest = macro.latest_macro(m)
    got = {r["scenario"]: r for r in macro.macro_scenarios(latest).collect()}
    assert got["Stress"]["bank_rate"] == pytest.approx(0.0575)
    assert got["Stress"]["cpi"] == pytest.approx(157.5)
    assert got["Stress"]["sector_index"] == pytest.approx(92)
    assert got["Upside"]["bank_rate"] == pytest.approx(0.0475)
    assert got["Upside"]["cpi"] == pytest.approx(147)
    assert got["Upside"]["sector_index"] == pytest.approx(105)


def test_latest_macro_defaults_per_column(spark):
    m = spark.createDataFrame([(date(2024, 3, 1), 0.04, None, None)], "indicator_date date, bank_rate double, cpi double, sector_index double")
    r = macro.latest_macro(m).first()
    assert (r["bank_rate"], r["cpi"], r["sector_index"]) == (0.04, 150.0, 100.0)


def test_merge_keeps_target_value_when_source_is_null(spark):
    target = spark.createDataFrame(
        [(date(2024, 1, 1), 0.05, 150.0, None, None, None, None, None)],
        "indicator_date date, bank_rate double, cpi double, gdp_growth double, usd_cad double, sector_index double, consumer_confidence double, loaded_at timestamp",
    )
    source = spark.createDataFrame([(date(2024, 1, 1), 0.04, None)], "indicator_date date, bank_rate double, cpi double")
    r = macro.merge_keep_existing(target, source).first()
    assert (r["bank_rate"], r["cpi"]) == (0.04, 150.0)


def test_local_date_keeps_the_offset_date(spark):
    df = spark.createDataFrame([("2026-05-21T18:48:43-07:00",)], "t string")
    assert df.select(local_date(F.col("t"))).first()[0] == date(2026, 5, 21)


def test_rate_payloads_tolerate_broken_bodies(spark):
    # Made-up payloads: a good body, an error page, truncated JSON, 'NA', no observations.
    rows = [
        (1, "2025-06-02 10:00:00", '{"observations": [{"d": "2025-06-01", "POLICY_RATE": {"v": "4.50"}}, {"d": "2025-06-02", "POLICY_RATE": {"v": "4.75"}}]}'),
        (2, "2025-06-03 10:00:00", "<html>503 Service Unavailable</html>"),
        (3, "2025-06-04 10:00:00", '{"observations": [{"d": "2025-06-0'),
        (4, "2025-06-05 10:00:00", '{"observations": [{"d": "2025-06-05", "POLICY_RATE": {"v": "NA"}}]}'),
        (5, "2025-06-06 10:00:00", '{"observations": []}'),
    ]
    df = spark.createDataFrame(rows, "fetch_id long, fetched_at string, body string").select(
        "fetch_id", F.to_timestamp("fetched_at").alias("fetched_at"), F.lit("POLICY_RATE").alias("series"), "body"
    )
    got = {r["fetch_id"]: r["bank_rate"] for r in rate_observations(df).collect()}
    assert float(got[1]) == 0.0475
    assert got[2] is None and got[3] is None and got[4] is None and got[5] is None


def test_whole_dollars_format(spark):
    df = spark.createDataFrame([(1234567.5,), (-1234.4,), (None,)], "v double")
    assert [r[0] for r in df.select(whole_dollars(F.col("v"))).collect()] == ["$1,234,568", "-$1,234", "$0"]


def test_empty_frame_keeps_old_table(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    assert store.replace("t", spark.createDataFrame([(1,)], "x int")) == 1
    assert store.replace("t", spark.createDataFrame([], "x int")) == 0
    assert store.read("t").count() == 1


def test_sized_settings_scale_with_input():
    from ledgerflow.plans.settings import sized_settings

    small = sized_settings(50 * 1024**2, 8)
    big = sized_settings(100 * 1024**4, 8000)
    assert small["spark.sql.shuffle.partitions"] == "8"
    assert int(big["spark.sql.shuffle.partitions"]) >= 800_000 // 8 - 8000
    assert int(big["spark.sql.shuffle.partitions"]) % 8000 == 0


def test_append_mode_adds_a_version(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    store.replace("t", spark.createDataFrame([(1,)], "x int"))
    assert store.replace("t", spark.createDataFrame([(2,), (3,)], "x int"), mode="append") == 2
    assert sorted(r[0] for r in store.read("t").collect()) == [1, 2, 3]
    assert store.replace("t", spark.createDataFrame([], "x int"), mode="append") == 0
    assert store.read("t").count() == 3


def test_concentration_keeps_the_unfiltered_total(spark):
    from decimal import Decimal

    from ledgerflow.operators import marts

    rows = [(f"n{i}", Decimal(b)) for i, b in enumerate([50, 40, 30, 20, 10, 9, 8, 7, 7, 5])]
    aging = spark.createDataFrame(rows, "customer_name string, balance decimal(18,2)")
    full = marts.ar_concentration(aging).first()
    # The two 7s tie for 8th place and both count.
    assert float(full["total_balance"]) == 186 and float(full["top8_balance"]) == 181
    assert full["insight"] == "Top 8 customers hold 97% of total AR"
    sliced = marts.ar_concentration(aging, sliced=aging.filter("balance < 40")).first()
    assert float(sliced["total_balance"]) == 186 and float(sliced["top8_balance"]) == 96


def test_table_freshness(spark):
    from datetime import datetime

    from ledgerflow.operators.quality import table_freshness

    a = spark.createDataFrame([(datetime(2025, 1, 1),), (datetime(2025, 2, 1),)], "loaded_at timestamp")
    b = spark.createDataFrame([], "scored_at timestamp")
    got = {r["table_name"]: (r["latest_load"], r["row_count"]) for r in table_freshness({"stg": (a, "loaded_at"), "pred": (b, "scored_at")}).collect()}
    assert got == {"stg": (datetime(2025, 2, 1), 2), "pred": (None, 0)}


def test_fingerprint_changes_with_new_files(spark, tmp_path):
    from ledgerflow.sources.store import folder_fingerprint

    folder = tmp_path / "landing"
    spark.createDataFrame([(1,)], "x int").write.parquet(str(folder / "a.parquet"))
    first = folder_fingerprint(spark, str(folder))
    assert folder_fingerprint(spark, str(folder)) == first
    spark.createDataFrame([(2,)], "x int").write.mode("append").parquet(str(folder / "a.parquet"))
    assert folder_fingerprint(spark, str(folder)) != first
