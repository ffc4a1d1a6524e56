"""The insight report: headline findings and the nested insight document.

Every input here is already aggregated (one row per regime, side, transition,
cluster or top wallet), so the report is assembled from a handful of small
rows. Nested fields are built with ``struct`` and ordered ``collect_list``
over those bounded tables; nothing is collected to the driver. A missing
regime, side or transition gives null figures, never a failure.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PROJECT = "Trader behaviour under market sentiment regimes"

NOTE = (
    "Regimes come from the daily fear/greed class of each fill's IST trade date; "
    "closing trades are fills with non-zero realized PnL; fees are not subtracted."
)


def money(c: Column) -> Column:
    """``$1,234`` (no decimals, halves to even); ``n/a`` for null."""
    text = F.when(c < 0, F.concat(F.lit("-$"), F.format_number(-c, 0))).otherwise(
        F.concat(F.lit("$"), F.format_number(c, 0))
    )
    return F.coalesce(text, F.lit("n/a"))


def percent(c: Column) -> Column:
    """``12.34%`` of a fraction, two decimals; ``n/a`` for null."""
    return F.coalesce(F.concat(F.format_number(c * F.lit(100.0), 2), F.lit("%")), F.lit("n/a"))


def text(c: Column) -> Column:
    return F.coalesce(c, F.lit("n/a"))


def headline_findings(highlights: DataFrame, contrast: DataFrame, best: DataFrame) -> DataFrame:
    """Three (title, detail) findings: the leading regimes, the short-versus-
    long contrast in one regime and the best transition, with an ``ordinal``
    giving their order. Each input is a single row."""
    lead = highlights.select(
        F.lit(1).alias("ordinal"),
        F.lit("Regime that pays best").alias("title"),
        F.concat(
            text(F.col("top_regime")),
            F.lit(" has the highest mean PnL per closing trade ("),
            money(F.col("top_avg_pnl")),
            F.lit(", mean return "),
            percent(F.col("top_avg_roi")),
            F.lit("); "),
            text(F.col("largest_regime")),
            F.lit(" realized the largest total ("),
            money(F.col("largest_total_pnl")),
            F.lit("); "),
            text(F.col("named_regime")),
            F.lit(" totals "),
            money(F.col("named_total_pnl")),
            F.lit("."),
        ).alias("detail"),
    )
    sides = contrast.select(
        F.lit(2).alias("ordinal"),
        F.concat(F.lit("Short versus long in "), text(F.col("regime"))).alias("title"),
        F.concat(
            F.lit("Short exposure realized "),
            money(F.col("short_total_pnl")),
            F.lit(" (mean return "),
            percent(F.col("short_avg_roi")),
            F.lit(") against "),
            money(F.col("long_total_pnl")),
            F.lit(" (mean return "),
            percent(F.col("long_avg_roi")),
            F.lit(") for long exposure."),
        ).alias("detail"),
    )
    trans = best.select(
        F.lit(3).alias("ordinal"),
        F.lit("Regime change that pays best").alias("title"),
        F.concat(
            text(F.col("transition")),
            F.lit(" averaged "),
            money(F.col("avg_daily_pnl")),
            F.lit(" per day over "),
            text(F.col("days").cast("string")),
            F.lit(" days (mean daily return "),
            percent(F.col("avg_roi")),
            F.lit(")."),
        ).alias("detail"),
    )
    return lead.unionByName(sides).unionByName(trans)


def _ordered(df: DataFrame, order: str, fields: list[str], alias: str) -> DataFrame:
    """One row holding ``df``'s rows as an array of structs in ``order``
    (a bounded table: a few findings, clusters or wallets)."""
    collected = df.agg(
        F.sort_array(F.collect_list(F.struct(F.col(order).alias("_o"), *[F.col(f) for f in fields]))).alias("_a")
    )
    return collected.select(
        F.transform("_a", lambda x: F.struct(*[x[f].alias(f) for f in fields])).alias(alias)
    )


def takeaways(highlights: DataFrame, contrast: DataFrame, best: DataFrame) -> DataFrame:
    """A short list of plain-language takeaways derived from the findings."""
    leader = F.when(
        F.col("short_total_pnl") > F.coalesce(F.col("long_total_pnl"), F.lit(float("-inf"))),
        F.lit("short"),
    ).when(F.col("long_total_pnl").isNotNull(), F.lit("long"))
    row = highlights.crossJoin(contrast).crossJoin(best)
    return row.select(
        F.array(
            F.concat(
                F.lit("Favour setups in "),
                text(F.col("top_regime")),
                F.lit(" regimes, where the average close pays most."),
            ),
            F.concat(
                F.lit("In "),
                text(F.col("regime")),
                F.lit(", "),
                text(leader),
                F.lit(" exposure realized more."),
            ),
            F.concat(
                F.lit("Watch for "), text(F.col("transition")), F.lit(" changes: they led daily PnL.")
            ),
            F.lit("Scale position size by wallet archetype rather than one rule for all wallets."),
        ).alias("strategy_takeaways")
    )


def insight_document(
    health: DataFrame,
    findings: DataFrame,
    ranking: DataFrame,
    top_wallets: DataFrame,
    highlights: DataFrame,
    contrast: DataFrame,
    best: DataFrame,
    project: str = PROJECT,
    note: str = NOTE,
) -> DataFrame:
    """The one-row nested insight document: input health, headline findings,
    ranked archetypes and top antifragile wallets (both in rank order, rank
    dropped) and strategy takeaways."""
    dh = health.select(
        F.struct(
            "trade_rows",
            "sentiment_days",
            "matched_trade_rows",
            "unmatched_trade_rows",
            "wallets",
            "coins",
            F.array(
                F.date_format("first_trade_date", "yyyy-MM-dd"), F.date_format("last_trade_date", "yyyy-MM-dd")
            ).alias("trade_date_range"),
            F.lit(note).alias("note"),
        ).alias("data_health")
    )
    hf = _ordered(findings, "ordinal", ["title", "detail"], "headline_findings")
    wa = _ordered(
        ranking,
        "rank",
        [
            "cluster_label",
            "traders",
            "avg_wallet_pnl",
            "avg_trades",
            "avg_win_rate",
            "avg_roi",
            "avg_short_share",
            "avg_coins",
        ],
        "wallet_archetypes",
    )
    tw = _ordered(
        top_wallets,
        "rank",
        ["account", "total_pnl", "fear_bucket_pnl", "greed_bucket_pnl", "antifragility_score", "short_share"],
        "top_antifragile_wallets",
    )
    st = takeaways(highlights, contrast, best)
    return (
        dh.crossJoin(hf)
        .crossJoin(wa)
        .crossJoin(tw)
        .crossJoin(st)
        .select(
            F.lit(project).alias("project"),
            "data_health",
            "headline_findings",
            "wallet_archetypes",
            "top_antifragile_wallets",
            "strategy_takeaways",
        )
    )
