"""Streaming jobs: a stream stopped and restarted part way equals the batch result."""

import os
import tempfile

import numpy as np
from pyspark.sql import Window
from pyspark.sql import functions as F

from regimekit.operators.quality import dedupe_fills
from regimekit.plans import inputs
from regimekit.sources.fills import raw_fills
from regimekit.streaming import fills as S
from regimekit.streaming import medians
from tests.oracle import rows


def _export_files(spark, tables_dir, folder, parts=3):
    """The fill table split by arrival time into ``parts`` export files."""
    raw = raw_fills(spark, tables_dir)
    ordered = raw.withColumn("_b", F.ntile(parts).over(Window.orderBy("received_at")))
    paths = []
    for b in range(1, parts + 1):
        path = os.path.join(folder, f"part-{b}")
        ordered.where(F.col("_b") == b).drop("_b").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _move_in(src, dest):
    for name in os.listdir(src):
        if name.endswith(".parquet"):
            os.replace(os.path.join(src, name), os.path.join(dest, f"{os.path.basename(src)}-{name}"))


def test_ingest_survives_a_restart(spark, sf0001):
    work = tempfile.mkdtemp(prefix="regimekit-stream-")
    staged = _export_files(spark, sf0001, os.path.join(work, "staged"))
    source = os.path.join(work, "source")
    os.makedirs(source)
    table, ck = os.path.join(work, "table"), os.path.join(work, "ck")
    _move_in(staged[0], source)
    _move_in(staged[1], source)
    S.ingest_fills(spark, source, table, ck, max_files=1)
    _move_in(staged[2], source)
    got = S.ingest_fills(spark, source, table, ck, max_files=1)
    want = dedupe_fills(raw_fills(spark, sf0001))
    assert rows(got.select("trade_id", "account", "received_at").toPandas()) == rows(
        want.select("trade_id", "account", "received_at").toPandas()
    )


def test_replaying_a_batch_changes_nothing(spark, sf0001):
    work = tempfile.mkdtemp(prefix="regimekit-replay-")
    table = os.path.join(work, "table")
    raw = raw_fills(spark, sf0001)
    first = raw.where(F.col("received_at") < F.lit("2024-06-01").cast("timestamp_ntz"))
    second = raw.where(F.col("received_at") >= F.lit("2024-06-01").cast("timestamp_ntz"))
    S.merge_fill_batch(first, table, 0)
    S.merge_fill_batch(second, table, 1)
    once = rows(S.read_fill_table(spark, table).toPandas())
    S.merge_fill_batch(second, table, 1)
    assert rows(S.read_fill_table(spark, table).toPandas()) == once
    assert len(once) == dedupe_fills(raw).count()


def test_streamed_regime_summary_equals_batch_after_restart(spark, sf0001):
    from regimekit.operators.regimes import regime_summary

    work = tempfile.mkdtemp(prefix="regimekit-regime-")
    staged = _export_files(spark, sf0001, os.path.join(work, "staged"), parts=2)
    source = os.path.join(work, "source")
    os.makedirs(source)
    table, ck = os.path.join(work, "table"), os.path.join(work, "ck")
    sentiment = inputs.sentiment(spark, sf0001)
    for part in staged:
        _move_in(part, source)
        S.run_batches(S.fill_stream(spark, source, 1), lambda df, bid: S.regime_partials(df, sentiment, table, bid), ck)
    got = S.regime_summary_from_partials(spark, table)
    want = regime_summary(inputs.closed(spark, sf0001))
    assert rows(got.toPandas()) == rows(want.toPandas())


def test_load_restarts_after_a_stop_in_the_first_batch(spark, sf0001, tmp_path):
    from regimekit.operators.quality import dedupe_fills
    from regimekit.sources.fills import raw_fills
    from regimekit.streaming.fills import incremental_load

    raw = raw_fills(spark, sf0001)
    (tmp_path / "table" / "batch_id=200" / "_temporary").mkdir(parents=True)  # what a stopped write leaves
    out = incremental_load(spark, raw, str(tmp_path / "table"), str(tmp_path / "progress"), 200)
    assert out.count() == dedupe_fills(raw).count()


def test_hours_are_utc_in_any_session_zone(spark, tmp_path):
    from datetime import datetime

    from regimekit.streaming.fills import hourly_partials, hourly_volume_from_partials

    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        rows = spark.createDataFrame([(3_600_000 * 5 + 7, "A", 2.0)], "timestamp_ms long, coin string, size_usd double")
        hourly_partials(rows, str(tmp_path / "hours"), 0)
        out = hourly_volume_from_partials(spark, str(tmp_path / "hours"))
        assert dict(out.dtypes)["hour"] == "timestamp_ntz"
        assert out.first().hour == datetime(1970, 1, 1, 5)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_streams_resume_in_their_work_folder(spark, sf0001, tmp_path):
    from regimekit.plans import regimes, streams, wallets

    staged = _export_files(spark, sf0001, str(tmp_path / "staged"), parts=2)
    (tmp_path / "tables" / "fills.parquet").mkdir(parents=True)
    for name in ("fear_greed", "regimes"):
        os.symlink(os.path.join(sf0001, f"{name}.parquet"), tmp_path / "tables" / f"{name}.parquet")
    jobs = {
        "regimes": (streams.stream_regime_summary, regimes.regime_summary),
        "wallets": (streams.stream_wallet_metrics, wallets.wallet_metrics),
    }
    for part in staged:
        _move_in(part, str(tmp_path / "tables" / "fills.parquet"))
        found = {name: job(spark, str(tmp_path / "tables"), str(tmp_path / name)) for name, (job, _) in jobs.items()}
    for name, (_, whole) in jobs.items():
        assert rows(found[name].toPandas()) == rows(whole(spark, sf0001).toPandas())
    results = spark.read.parquet(str(tmp_path / "regimes" / "table" / "result"))
    assert results.select("batch_id").distinct().count() == 2


def test_medians_stay_exact_while_values_drift(spark, tmp_path):
    rng, table, seen, brackets = np.random.default_rng(2), str(tmp_path), {}, []
    batches = [{"a": rng.normal(size=4000), "b": np.array([1.0])}, {"a": rng.normal(size=900)}, {"a": rng.normal(3, 1, 5000), "b": np.array([1.0, 2.0, 5.0])}, {}, {"c": np.full(50, 7.0)}]
    assert medians.medians(spark, table).collect() == []
    for number, batch in enumerate(batches):
        rows = [(k, float(v)) for k, vs in batch.items() for v in vs] + [("a", None), ("a", float("nan")), ("d", None), (None, 1.0)]
        frame = spark.createDataFrame(rows, "key string, value double")
        for _ in range(2 if number in (0, 2) else 1):  # a batch that is taken in again counts once
            medians.take_in(frame, table, number)
        seen = {k: np.concatenate([seen.get(k, []), batch.get(k, [])]) for k in {*seen, *batch}}
        assert {r.key: r.median for r in medians.medians(spark, table).collect()} == {k: np.median(v) for k, v in seen.items()}
        brackets.append({r.key: r.low for r in spark.read.parquet(f"{table}/brackets/batch_id={number}").collect()}["a"])
    assert brackets[0] == brackets[1] != brackets[2] == brackets[3] == brackets[4]
