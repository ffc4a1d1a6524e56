"""Stored daily results that are brought up to date."""

import pytest

from regimekit.plans import streams
from regimekit.streaming import fills_sql, refresh
from tests.oracle import assert_same


@pytest.mark.parametrize("which", ["sf0001", "sf001", "odd_dir"])
def test_matches_reference_sql(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    assert_same(streams.daily_results_refresh(spark, tables_dir), tables_dir, fills_sql.DAILY_RESULTS_REFRESH_SQL)


def test_a_rerun_restates_nothing_and_the_cutoff_leaves_no_trace(spark, sf0001, tmp_path):
    works = [str(tmp_path / name) for name in ("early", "late")]
    for work, cutoff in zip(works, ("2024-03-01", "2025-07-01"), strict=True):
        assert streams.daily_results_refresh(spark, sf0001, cutoff, work).count() > 0
    a, b = ({r.date: (r.classification, r.closes, round(r.pnl, 4)) for r in refresh.daily_results(spark, w).collect()} for w in works)
    a, b = ({d: r for d, r in x.items() if r[1]} for x in (a, b))
    assert a == b and a
    assert streams.daily_results_refresh(spark, sf0001, "2025-07-01", works[1]).count() == 0


def test_a_stopped_refresh_is_done_again(spark, sf0001, tmp_path, monkeypatch):
    work = str(tmp_path / "work")
    wanted = sorted(map(str, streams.daily_results_refresh(spark, sf0001).drop("old_total_pnl", "new_total_pnl").collect()))
    real = refresh.store

    def stops(df, path):
        if "/daily/" in path and refresh.finished(spark, work):
            raise KeyboardInterrupt
        return real(df, path)

    monkeypatch.setattr(refresh, "store", stops)
    with pytest.raises(KeyboardInterrupt):
        streams.daily_results_refresh(spark, sf0001, work=work)
    monkeypatch.undo()
    again = streams.daily_results_refresh(spark, sf0001, work=work)
    assert sorted(map(str, again.drop("old_total_pnl", "new_total_pnl").collect())) == wanted
