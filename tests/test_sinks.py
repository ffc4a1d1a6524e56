"""Written results read back to the same rows."""

import glob
import json
import os
import tempfile

from regimekit.plans import pipeline
from regimekit.sources.sinks import read_csv, write_csv
from tests.oracle import rows


def test_csv_round_trip_keeps_nulls_spaces_and_full_precision(spark):
    df = spark.createDataFrame(
        [(" Neutral", 0.1 + 0.2, None, "a,b"), ("", -4235.153050999999, 3, 'say "x"'), (None, None, None, None)],
        "classification string, total double, n bigint, note string",
    )
    path = os.path.join(tempfile.mkdtemp(prefix="regimekit-csv-"), "t")
    write_csv(df, path)
    back = read_csv(spark, path, df.schema)
    assert rows(back.toPandas(), 17) == rows(df.toPandas(), 17)


def test_run_analysis_writes_every_output(spark, sf0001):
    out = tempfile.mkdtemp(prefix="regimekit-run-")
    result = {r.output: r for r in pipeline.run_analysis(spark, sf0001, out, starts=3).collect()}
    assert set(result) == {
        "regime_summary",
        "direction_by_regime",
        "daily_metrics",
        "transition_summary",
        "wallet_metrics",
        "wallet_clusters",
        "insights",
    }
    assert result["wallet_clusters"].rows == 4
    assert abs(result["wallet_metrics"].total_pnl - result["wallet_clusters"].total_pnl) < 1e-6
    doc = json.loads(open(glob.glob(os.path.join(out, "insights", "*.json"))[0]).read())
    assert set(doc) == {
        "project",
        "data_health",
        "headline_findings",
        "wallet_archetypes",
        "top_antifragile_wallets",
        "strategy_takeaways",
    }
    assert len(doc["headline_findings"]) == 3 and len(doc["wallet_archetypes"]) == 4
    regime = spark.read.option("header", True).csv(os.path.join(out, "regime_summary"))
    assert regime.count() == result["regime_summary"].rows


def test_written_tables_and_document_read_back(spark, sf0001, tmp_path):
    out = str(tmp_path)
    for _ in range(2):  # the second run replaces the files of the first
        counts = {r.output: r.rows for r in pipeline.write_tables(spark, sf0001, out, starts=2).collect()}
    wanted = pipeline.analysis(spark, sf0001, starts=2)
    tables = {
        "regime_summary": wanted.regime, "direction_by_regime": wanted.side, "daily_metrics": wanted.daily,
        "transition_summary": wanted.transitions, "wallet_metrics": wanted.segments.archetypes, "wallet_clusters": wanted.segments.summary,
    }
    assert counts.keys() == tables.keys()
    for name, table in tables.items():
        back = read_csv(spark, os.path.join(out, name), table.schema)
        assert rows(back.toPandas()) == rows(table.toPandas()) and back.count() == counts[name], name
    assert [tuple(r) for r in pipeline.write_insights(spark, sf0001, out, starts=2).collect()] == [("insights", 1)]
    document = wanted.insight_document()
    back = spark.read.schema(document.schema).json(os.path.join(out, "insights")).first().asDict(True)
    health = document.first().asDict(True)["data_health"]
    assert back["data_health"] == health and len(back["wallet_archetypes"]) == 4 and back["top_antifragile_wallets"]
