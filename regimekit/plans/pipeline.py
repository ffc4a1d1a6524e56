"""The whole batch job and its report and file outputs.

``analyse`` writes the closing trades once and runs the four
analyses on them: regimes, sides, daily transitions and wallet segments.
``run_analysis`` writes six tables and the insight document from one such
analysis. Clustering runs before anything is written, so a job with too few
wallets fails without touching the output folder.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from regimekit.operators import health as H
from regimekit.operators import regimes as R
from regimekit.operators import report as O
from regimekit.operators import segments as G
from regimekit.operators import transitions as T
from regimekit.operators import wallets as W
from regimekit.operators.enrich import closing_trades, enrich_fills
from regimekit.plans import inputs
from regimekit.plans.segments import K, SEED, STARTS, Segmentation, segment_wallets
from regimekit.sources.sinks import write_counted, write_json_record
from regimekit.sources.tables import materialize, shared_work_dir

log = logging.getLogger(__name__)


@dataclass
class Analysis:
    fills: DataFrame
    sentiment: DataFrame
    closed: DataFrame
    regime: DataFrame
    side: DataFrame
    daily: DataFrame
    transitions: DataFrame
    segments: Segmentation

    def findings_inputs(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        return (
            R.regime_highlights(self.regime),
            R.side_contrast(self.side),
            T.best_transition(self.transitions),
        )

    def headline_findings(self) -> DataFrame:
        return O.headline_findings(*self.findings_inputs())

    def insight_document(self) -> DataFrame:
        highlights, contrast, best = self.findings_inputs()
        top = W.top_antifragile_wallets(self.segments.profile)
        return O.insight_document(
            H.data_health(self.fills, self.sentiment),
            O.headline_findings(highlights, contrast, best),
            G.archetype_ranking(self.segments.summary),
            top,
            highlights,
            contrast,
            best,
        )


def analyse(
    fills: DataFrame,
    sentiment: DataFrame,
    k: int = K,
    starts: int = STARTS,
    seed: int = SEED,
) -> Analysis:
    """Closing trades, built once as a table in the shared work folder, and the
    four analyses over them."""
    closed = materialize(closing_trades(enrich_fills(fills, sentiment)), "closing-trades")
    daily = T.daily_metrics(closed, sentiment)
    return Analysis(
        fills=fills,
        sentiment=sentiment,
        closed=closed,
        regime=R.regime_summary(closed),
        side=R.side_regime_summary(closed),
        daily=daily,
        transitions=T.transition_summary(daily),
        segments=segment_wallets(closed, k, starts, seed),
    )


def analysis(spark: SparkSession, tables_dir: str, **params) -> Analysis:
    return analyse(inputs.fills(spark, tables_dir), inputs.sentiment(spark, tables_dir), **params)


def headline_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three formatted findings: leading regime, short-versus-long contrast, best transition."""
    closed = materialize(inputs.closed(spark, tables_dir), "closing-trades")
    highlights = R.regime_highlights(R.regime_performance(closed))
    side = R.side_regime_summary(closed)
    best = T.best_transition(T.transition_summary(T.daily_metrics(closed, inputs.sentiment(spark, tables_dir))))
    return O.headline_findings(highlights, R.side_contrast(side), best)


def insight_document(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The one-row nested insight document."""
    return analysis(spark, tables_dir).insight_document()


# Output name, the analysis table it holds, and the column whose sum is reported.
TABLE_OUTPUTS = [
    ("regime_summary", "regime", "total_pnl"),
    ("direction_by_regime", "side", "total_pnl"),
    ("daily_metrics", "daily", "total_pnl"),
    ("transition_summary", "transitions", None),
    ("wallet_metrics", "wallets", "total_pnl"),
    ("wallet_clusters", "clusters", "total_cluster_pnl"),
]


def _tables(a: Analysis) -> dict[str, DataFrame]:
    return {
        "regime": a.regime,
        "side": a.side,
        "daily": a.daily,
        "transitions": a.transitions,
        "wallets": a.segments.archetypes,
        "clusters": a.segments.summary,
    }


def _write_tables(a: Analysis, out_dir: str) -> list[tuple[str, int, float | None]]:
    tables = _tables(a)
    written = []
    for name, key, total in TABLE_OUTPUTS:
        rows, tot = write_counted(
            tables[key], f"{out_dir.rstrip('/')}/{name}", single_file=(key != "wallets"), total=total
        )
        written.append((name, rows, tot))
    return written


def write_tables(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, starts: int = STARTS
) -> DataFrame:
    """Write the six result tables as headed CSV folders under ``out_dir``
    (a fresh folder in the shared work area by default), replacing earlier
    output. Returns one row per output with its row count."""
    out_dir = out_dir or shared_work_dir(spark, "tables")
    written = _write_tables(analysis(spark, tables_dir, starts=starts), out_dir)
    return spark.createDataFrame([(n, r) for n, r, _ in written], "output string, rows bigint")


def write_insights(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, starts: int = STARTS
) -> DataFrame:
    """Write the insight document as one JSON record under ``out_dir/insights``."""
    out_dir = out_dir or shared_work_dir(spark, "insights")
    write_json_record(analysis(spark, tables_dir, starts=starts).insight_document(), f"{out_dir.rstrip('/')}/insights")
    return spark.createDataFrame([("insights", 1)], "output string, records bigint")


def run_analysis(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    k: int = K,
    starts: int = STARTS,
    seed: int = SEED,
) -> DataFrame:
    """The whole batch job: load both inputs, build closing trades once, run
    the four analyses, write six tables and the insight document under
    ``out_dir``. Returns one row per output: name, rows and PnL total."""
    out_dir = out_dir or shared_work_dir(spark, "run")
    fills = inputs.fills(spark, tables_dir)
    sentiment = inputs.sentiment(spark, tables_dir)
    dropped = H.unmatched_trade_rows(fills, sentiment).first()["unmatched_trade_rows"]
    log.warning("%d fills have no sentiment day and are left out of the analysis", dropped)
    a = analyse(fills, sentiment, k, starts, seed)
    written = _write_tables(a, out_dir)
    write_json_record(a.insight_document(), f"{out_dir.rstrip('/')}/insights")
    written.append(("insights", 1, None))
    return spark.createDataFrame(written, "output string, rows bigint, total_pnl double")
