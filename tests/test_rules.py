"""Hand-worked cases for the rules that are easy to get subtly wrong."""

import math
from datetime import date

import pytest
from pyspark.sql import functions as F

from regimekit.functions import columns as C
from regimekit.functions.stats import exact_median
from regimekit.operators import enrich as E
from regimekit.operators import segments as G
from regimekit.operators import transitions as T
from regimekit.sources.fills import type_fills


def test_exposure_side_rules(spark):
    cases = [
        ("Close Long", "SELL", "Short"),
        ("Close Short", "BUY", "Long"),
        ("OPEN LONG", "BUY", "Long"),
        (" Open Long", "SELL", "Short"),
        (None, "BUY", "Long"),
        (None, None, "Short"),
        ("Partial Close Short", "BUY", "Long"),
        ("Liquidated Cross Short", "BUY", "Short"),
        ("Long > Short", "SELL", "Long"),
        ("Short > Long", "BUY", "Short"),
        ("Settlement", "SELL", "Long"),
        ("Spot Dust Conversion", "BUY", "Short"),
        ("Auto-Deleveraging", "BUY", "Short"),
        ("Liquidated Cross Long", "buy", "Long"),
    ]
    df = spark.createDataFrame([(d, s) for d, s, _ in cases], "direction string, side string")
    got = [r[0] for r in df.select(C.exposure_side(F.col("direction"), F.col("side"))).collect()]
    assert got == [want for _, _, want in cases]


def test_close_and_win_flags_treat_missing_pnl_as_a_non_winning_close(spark):
    df = spark.createDataFrame(
        [(1.5, 100.0), (0.0, 100.0), (None, 100.0), (float("nan"), 100.0), (-2.0, 0.0)],
        "closed_pnl double, size_usd double",
    )
    df = df.withColumn("direction", F.lit("Close Long")).withColumn("side", F.lit("SELL"))
    rows = E.with_measures(df.withColumn("closed_pnl", C.clean_pnl(F.col("closed_pnl")))).collect()
    assert [r.is_close for r in rows] == [True, False, True, True, True]
    assert [r.is_win for r in rows] == [True, False, False, False, False]
    assert rows[0].roi_trade == pytest.approx(0.015)
    assert rows[4].roi_trade is None and rows[2].roi_trade is None


def test_trade_date_reads_unpadded_day_first_text_without_zone_shift(spark):
    df = spark.createDataFrame(
        [("5-3-2024 8:05",), ("01-03-2024 23:59",), ("",), (None,)], "timestamp_ist string"
    )
    got = [r[0] for r in df.select(C.trade_date(F.col("timestamp_ist"))).collect()]
    assert got == [date(2024, 3, 5), date(2024, 3, 1), None, None]


def test_invalid_trade_time_fails_naming_the_input(spark):
    df = spark.createDataFrame([("31-02-2024 03:05",)], "timestamp_ist string")
    with pytest.raises(Exception, match="fills-under-test"):
        df.select(C.trade_date(F.col("timestamp_ist"), "fills-under-test")).collect()


def test_previous_regime_skips_days_without_closes(spark):
    closed = spark.createDataFrame(
        [
            (date(2024, 1, 1), 10.0, "a", "Fear"),
            (date(2024, 1, 5), -4.0, "b", "Greed"),
            (date(2024, 1, 6), 1.0, "a", "Greed"),
        ],
        "date date, closed_pnl double, account string, classification string",
    ).select(
        "date",
        "closed_pnl",
        "account",
        F.lit(1.0).alias("abs_notional"),
        F.lit(0.1).alias("roi_trade"),
        F.lit("Long").alias("exposure_side"),
    )
    sentiment = spark.createDataFrame(
        [(date(2024, 1, d), float(d), c) for d, c in [(1, "Fear"), (2, "Fear"), (3, "Neutral"), (5, "Greed"), (6, "Greed")]],
        "date date, value double, classification string",
    )
    rows = T.daily_metrics(closed, sentiment).orderBy("date").collect()
    assert [r.transition for r in rows] == ["Start -> Fear", "Fear -> Greed", "Greed -> Greed"]


def test_exact_median_matches_spark_median_with_one_dominant_group(spark):
    # One group holds most rows, as one hot wallet or regime would.
    rows = [("hot", float(i % 997) - 300.5) for i in range(20000)]
    rows += [("small", v) for v in (1.0, 2.0, 3.0, 10.0)] + [("single", 7.0), ("empty", None)]
    df = spark.createDataFrame(rows, "k string, v double")
    got = {r.k: r.m for r in exact_median(df, ["k"], "v", "m").collect()}
    want = {r.k: r.m for r in df.groupBy("k").agg(F.median("v").alias("m")).collect()}
    assert got["small"] == 2.5
    assert got["empty"] is None
    for k in want:
        assert (got[k] is None and want[k] is None) or math.isclose(got[k], want[k])


def test_refined_bracket_gives_the_same_exact_median(spark):
    # A coarse first sketch and a forced second pass, on one dominant group.
    rows = [("hot", float((i * 7919) % 5003) / 7.0) for i in range(30000)]
    rows += [("even", v) for v in (4.0, 1.0, 3.0, 2.0)] + [("nulls", None)]
    df = spark.createDataFrame(rows, "k string, v double")
    got = {r.k: r.m for r in exact_median(df, ["k"], "v", "m", accuracy=100).collect()}
    want = {r.k: r.m for r in df.groupBy("k").agg(F.median("v").alias("m")).collect()}
    assert got["even"] == 2.5 and got["nulls"] is None
    assert math.isclose(got["hot"], want["hot"])


def test_cluster_label_rules_are_strict_and_ordered(spark):
    summary = spark.createDataFrame(
        [
            (0, 0.25, 100.0, 0.5, 10.0, 5.0),
            (1, 0.20, 100.0, 0.9, 99.0, 5.0),
            (2, 0.05, 900.0, 0.5, 1.0, 41.0),
            (3, None, 100.0, 0.5, 1.0, 80.0),
        ],
        "cluster int, avg_roi double, avg_trades double, avg_short_share double, avg_volume double, avg_coins double",
    )
    got = {r.cluster: r.cluster_label for r in G.with_cluster_labels(summary).collect()}
    assert got == {
        0: G.PRECISION_SNIPERS,
        1: G.VOLUME_FIRST_SHORTS,
        2: G.DIVERSIFIED_SCALERS,
        3: G.SWING_TRADERS,
    }


def test_type_fills_binds_by_name_and_nulls_nan_pnl(spark):
    raw = spark.createDataFrame(
        [("x", float("nan"), "05-03-2024 09:05", "Buy", "BUY", "0xa", 10.0)],
        "extra string, closed_pnl double, timestamp_ist string, direction string, side string, account string, size_usd double",
    ).withColumn("coin", F.lit("BTC"))
    row = type_fills(raw).first()
    assert row.closed_pnl is None and row.account == "0xa" and row.trade_date == date(2024, 3, 5)
