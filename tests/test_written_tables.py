"""Jobs that write their table, layouts of text files, and plans that must stay small."""

import os

import pytest

from regimekit.operators.wallets import wallet_profile
from regimekit.plans import inputs, prepare, quality, segments, transitions
from regimekit.sources import tables
from regimekit.sources.fills import raw_fills
from regimekit.sources.sentiment import read_sentiment_text


@pytest.mark.parametrize(
    "job", [prepare.load_fills, prepare.load_fear_greed, transitions.daily_metrics], ids=lambda f: f.__name__
)
def test_jobs_write_what_they_return(spark, sf0001, tmp_path, job):
    out = job(spark, sf0001, str(tmp_path / "out"))
    written = spark.read.parquet(str(tmp_path / "out"))
    assert written.schema == out.schema and written.count() == out.count() > 0


def test_merging_the_same_publications_again_changes_nothing(spark, sf0001, tmp_path):
    first, second = (prepare.upsert_fear_greed(spark, sf0001, str(tmp_path / "index")).collect() for _ in range(2))
    assert sorted(map(str, first)) == sorted(map(str, second)) and first
    assert {p.name for p in (tmp_path / "index").iterdir()} == {"version=0", "version=1"}


def test_quarantine_keeps_every_fill_on_one_side(spark, sf0001, tmp_path):
    bad = quality.quarantine_bad_fills(spark, sf0001, str(tmp_path / "out"))
    clean = spark.read.parquet(str(tmp_path / "out" / "clean"))
    assert bad.count() + clean.count() == raw_fills(spark, sf0001).count()
    assert bad.where("size(reasons) = 0").count() == 0


def test_wallet_table_has_a_label_for_every_wallet(spark, sf0001, tmp_path):
    out = segments.wallet_archetypes(spark, sf0001, str(tmp_path / "wallets"))
    assert out.where("cluster_label is null").count() == 0
    assert out.count() == inputs.closed(spark, sf0001).select("account").where("account is not null").distinct().count()


def test_text_layouts_give_the_same_rows(spark, tmp_path):
    lines = ["timestamp,value,classification,date", "1517463000,30,Fear,2018-02-01", "1517549400,15,Extreme Fear,2018-02-02"]
    files = {
        "comma": "\n".join(lines),
        "tab": "\n".join(lines).replace(",", "\t"),
        "packed": "\n".join('"' + line.replace(",", "\t") + '"' for line in lines),
    }
    found = set()
    for name, text in files.items():
        (tmp_path / name).write_text(text + "\n")
        found.add(str(sorted(map(str, read_sentiment_text(spark, str(tmp_path / name)).collect()))))
    assert len(found) == 1 and "Extreme Fear" in found.pop()
    (tmp_path / "other").write_text("\n".join(lines).replace(",", ";"))
    with pytest.raises(ValueError, match="other"):
        read_sentiment_text(spark, str(tmp_path / "other"))


def test_wallet_profile_shuffles_once(spark, capsys):
    closed = spark.createDataFrame(
        [], "account string, date date, coin string, is_win boolean, closed_pnl double, abs_notional double, "
        "roi_trade double, exposure_side string, classification string"
    )
    wallet_profile(closed).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and "Expand" not in plan


def test_discarding_intermediate_tables_keeps_results(spark, sf0001, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "_intermediate", [])
    transitions.daily_metrics(spark, sf0001, str(tmp_path / "out"))
    kept = tables.materialize(spark.range(5))
    files = [path.removeprefix("file:") for path in tables._intermediate]
    assert kept.count() == 5 and files and all(map(os.path.isdir, files))
    assert tables.discard_intermediate(spark) == len(files) and tables.discard_intermediate(spark) == 0
    assert not any(map(os.path.exists, files)) and spark.read.parquet(str(tmp_path / "out")).count() > 0
