"""Regime analyses against their reference SQL on the shared test tables."""

import pytest

from regimekit.operators import regimes_sql as Q
from regimekit.plans import regimes as P
from tests.oracle import assert_same

CASES = [
    ("regime_summary", P.regime_summary, Q.REGIME_SUMMARY_SQL),
    ("side_regime_summary", P.side_regime_summary, Q.SIDE_REGIME_SUMMARY_SQL),
    ("edge_matrix", P.edge_matrix, Q.EDGE_MATRIX_SQL),
    ("side_contrast", P.side_contrast, Q.SIDE_CONTRAST_SQL),
    ("regime_ranking", P.regime_ranking, Q.REGIME_RANKING_SQL),
    ("regime_highlights", P.regime_highlights, Q.REGIME_HIGHLIGHTS_SQL),
    ("bucket_summary", P.bucket_summary, Q.BUCKET_SUMMARY_SQL),
    ("monthly_regime_summary", P.monthly_regime_summary, Q.MONTHLY_REGIME_SUMMARY_SQL),
    ("coin_regime_summary", P.coin_regime_summary, Q.COIN_REGIME_SUMMARY_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_reference_sql(spark, request, name, job, sql, which):
    tables_dir = request.getfixturevalue(which)
    assert_same(job(spark, tables_dir), tables_dir, sql)
