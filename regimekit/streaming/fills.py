"""Keep fills and their analyses current as the export streams in.

Every job reads the fill export with Structured Streaming and processes each
micro-batch in ``foreachBatch``. A batch writes only to its own folder,
``<table>/batch_id=<n>``, in overwrite mode, so a batch replayed after a
failure replaces its earlier attempt; together with the query checkpoint
(which records the source files already consumed) every fill counts exactly
once across stops and restarts. Late fills are never dropped: no watermark
limits how late a fill may arrive.

Aggregates are kept as *mergeable partials*: each batch writes sums and
counts at a fine grain (for example per wallet, date and coin), and the
current result is one aggregation over all partials. Distinct counts stay
exact because the grain contains the counted key. Exact medians are kept
current by ``streaming.medians``, which reads only values near the middle again.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StructField, StructType

from regimekit.functions import columns as C
from regimekit.functions.keys import join_on_keys
from regimekit.operators import enrich as E
from regimekit.operators import wallets as W
from regimekit.operators.quality import dedupe_fills
from regimekit.schema import FILL_COLUMNS, FILL_IDENTITY, FILL_SCHEMA
from regimekit.sources.fills import type_fills
from regimekit.streaming import medians


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def fill_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The raw fill export as a stream. ``source`` is a folder that receives
    Parquet export files (consumed in arrival order) or a single export file."""
    reader = spark.readStream.schema(FILL_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_dir(spark, source):
        return reader.parquet(source)
    parent, name = source.rstrip("/").rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(parent)


def run_batches(
    stream: DataFrame,
    handle: Callable[[DataFrame, int], None],
    checkpoint: str,
    name: str | None = None,
) -> None:
    """Process everything available now, batch by batch, and stop. Progress
    is checkpointed, so a later call with the same checkpoint resumes with
    the files that arrived since."""
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()


def write_batch(df: DataFrame, table: str, batch_id: int) -> None:
    """Write one batch's rows to its own folder, replacing a previous attempt."""
    df.write.mode("overwrite").parquet(f"{table.rstrip('/')}/batch_id={batch_id}")


def read_parts(spark: SparkSession, table: str) -> DataFrame | None:
    """All batch folders of a fill table, or None before the first batch. The
    schema is given, since a first batch that was stopped leaves no file to
    take it from."""
    if not _is_dir(spark, table):
        return None
    parts = StructType([*FILL_SCHEMA.fields, StructField("batch_id", LongType()), StructField("event_month", DateType())])
    return spark.read.schema(parts).parquet(table)


# ---------------------------------------------------------------- fill table


def event_month(timestamp_ms: Column) -> Column:
    """First day of the UTC calendar month of a fill's trade instant. Copies
    of one fill share ``timestamp_ms``, so they always share this month."""
    day = F.floor(timestamp_ms / F.lit(86_400_000)).cast("int")
    return F.trunc(F.date_add(F.lit("1970-01-01").cast("date"), day), "month")


def merge_fill_batch(batch: DataFrame, table: str, batch_id: int) -> None:
    """Merge one batch of raw fills into a deduplicated fill table.

    The batch is first reduced to one row per same fill (earliest arrival).
    A fill already stored by an earlier batch is skipped unless this copy
    arrived earlier, in which case it is stored as a correction. Rows of this
    batch's own folder (an earlier attempt) are ignored, so a replay gives the
    same folder. The join is on the fill identity with null-safe equality.

    Stored parts are partitioned by event month. Repeats and re-deliveries
    share their fill's event month, so only the earlier parts of the months
    this batch touches are read (directory pruning). A batch of recent
    arrivals touches one or two months, not the whole history. The month list
    holds one date per distinct event month of the batch, bounded by the
    time span.
    """
    spark = batch.sparkSession
    fresh = dedupe_fills(batch.select(*FILL_COLUMNS)).withColumn("event_month", event_month(F.col("timestamp_ms")))
    fresh = fresh.persist()
    try:
        earlier = read_parts(spark, table)
        if earlier is not None:
            months = [r[0] for r in fresh.select("event_month").distinct().collect()]
            known = (
                earlier.where((F.col("batch_id") != F.lit(batch_id)) & F.col("event_month").isin(months))
                .groupBy(*FILL_IDENTITY)
                .agg(F.min("received_at").alias("_known_at"))
            )
            joined = join_on_keys(fresh, known, FILL_IDENTITY, "left")
            out = joined.where(
                F.col("_known_at").isNull() | (F.col("received_at") < F.col("_known_at"))
            ).select(*FILL_COLUMNS, "event_month")
        else:
            out = fresh
        out.write.mode("overwrite").partitionBy("event_month").parquet(f"{table.rstrip('/')}/batch_id={batch_id}")
    finally:
        fresh.unpersist()


def read_fill_table(spark: SparkSession, table: str) -> DataFrame:
    """The deduplicated fill table: one row per same fill with its earliest
    arrival (a stored correction replaces the later copy)."""
    parts = read_parts(spark, table)
    if parts is None:
        return spark.createDataFrame([], FILL_SCHEMA)
    return dedupe_fills(parts.select(*FILL_COLUMNS))


INGEST_COLUMNS = [
    "account",
    "coin",
    "size_usd",
    "side",
    "timestamp_ist",
    "direction",
    "closed_pnl",
    "trade_id",
    "timestamp_ms",
    "received_at",
    "trade_date",
]


def ingest_fills(spark: SparkSession, source: str, table: str, checkpoint: str, max_files: int | None = None) -> DataFrame:
    """Stream the export into the deduplicated fill table; return the typed
    table with trade dates (NaN PnL as null)."""
    run_batches(
        fill_stream(spark, source, max_files),
        lambda df, bid: merge_fill_batch(df, table, bid),
        checkpoint,
    )
    return type_fills(read_fill_table(spark, table)).select(*INGEST_COLUMNS)


# ------------------------------------------------------- streamed aggregates


def _closes(batch: DataFrame, sentiment: DataFrame) -> DataFrame:
    """The batch's closing trades: a stream-static join with the index."""
    return E.closing_trades(E.enrich_fills(type_fills(batch), sentiment))


def regime_partials(batch: DataFrame, sentiment: DataFrame, table: str, batch_id: int) -> None:
    """Per batch: sums per (class, wallet), and its PnL taken into the medians."""
    closed = _closes(batch, sentiment).persist()
    try:
        sums = closed.groupBy("classification", "account").agg(
            F.count(F.lit(1)).alias("_n"),
            F.sum("closed_pnl").alias("_pnl"),
            F.count("closed_pnl").alias("_pnl_n"),
            F.sum(F.coalesce(F.col("is_win"), F.lit(False)).cast("long")).alias("_wins"),
            F.sum("roi_trade").alias("_roi"),
            F.count("roi_trade").alias("_roi_n"),
            F.sum("abs_notional").alias("_vol"),
        )
        write_batch(sums, f"{table}/sums", batch_id)
        medians.take_in(closed.select(F.col("classification").alias("key"), F.col("closed_pnl").alias("value")), f"{table}/medians", batch_id)
    finally:
        closed.unpersist()


def regime_summary_from_partials(spark: SparkSession, table: str) -> DataFrame:
    """``regime_summary`` from the partials of every batch so far."""
    sums = spark.read.parquet(f"{table}/sums")
    n = F.sum("_n")
    summary = sums.groupBy("classification").agg(
        n.alias("close_trades"),
        F.count_distinct("account").alias("traders"),
        C.zero_if_null(F.sum("_pnl")).alias("total_pnl"),
        F.try_divide(F.sum("_pnl"), F.sum("_pnl_n")).alias("avg_pnl"),
        (F.sum("_wins") / n).alias("win_rate"),
        F.try_divide(F.sum("_roi"), F.sum("_roi_n")).alias("avg_roi"),
        C.zero_if_null(F.sum("_vol")).alias("gross_volume"),
    )
    middle = medians.medians(spark, f"{table}/medians").toDF("classification", "median_pnl")
    out = summary.join(middle, "classification", "left")
    return out.select(
        "classification",
        "close_trades",
        "traders",
        "total_pnl",
        "avg_pnl",
        "median_pnl",
        "win_rate",
        "avg_roi",
        "gross_volume",
        (F.try_divide(F.col("total_pnl"), F.col("gross_volume")) * F.lit(1_000_000.0)).alias(
            "pnl_per_million_volume"
        ),
    )


def update_regime_summary(batch: DataFrame, sentiment: DataFrame, table: str, batch_id: int) -> None:
    """Take in one batch and write the result table as it stands after it."""
    regime_partials(batch, sentiment, table, batch_id)
    write_batch(regime_summary_from_partials(batch.sparkSession, table), f"{table}/result", batch_id)


def latest_regime_summary(spark: SparkSession, table: str) -> DataFrame:
    """The result table after the last batch."""
    results = spark.read.parquet(f"{table}/result")
    last = results.agg(F.max("batch_id")).first()[0]
    return results.where(F.col("batch_id") == F.lit(last)).drop("batch_id")


def daily_partials(batch: DataFrame, sentiment: DataFrame, table: str, batch_id: int) -> None:
    """Per batch: sums per (trade date, wallet); a late fill lands on its own day."""
    closed = _closes(batch, sentiment)
    sums = closed.groupBy("date", "account").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("closed_pnl").alias("_pnl"),
        F.sum("abs_notional").alias("_vol"),
        F.sum("roi_trade").alias("_roi"),
        F.count("roi_trade").alias("_roi_n"),
        F.sum((F.col("exposure_side") == F.lit("Short")).cast("long")).alias("_shorts"),
    )
    write_batch(sums, table, batch_id)


def daily_metrics_from_partials(spark: SparkSession, table: str) -> DataFrame:
    parts = spark.read.parquet(table)
    n = F.sum("_n")
    return parts.groupBy("date").agg(
        C.zero_if_null(F.sum("_pnl")).alias("total_pnl"),
        n.alias("close_trades"),
        F.count_distinct("account").alias("traders"),
        C.zero_if_null(F.sum("_vol")).alias("volume"),
        F.try_divide(F.sum("_roi"), F.sum("_roi_n")).alias("avg_roi"),
        (F.sum("_shorts") / n).alias("short_share"),
    )


def wallet_partials(batch: DataFrame, sentiment: DataFrame, table: str, batch_id: int) -> None:
    """Per batch: the wallet profile's first-stage sums per (wallet, date, coin)."""
    write_batch(W.wallet_partials(_closes(batch, sentiment)), table, batch_id)


def wallet_metrics_from_partials(spark: SparkSession, table: str) -> DataFrame:
    return W.wallet_metrics_from_partials(spark.read.parquet(table).drop("batch_id"))


def hourly_partials(batch: DataFrame, table: str, batch_id: int) -> None:
    """Per batch: fills and volume per (event hour, coin); event time is the
    UTC instant of ``timestamp_ms``."""
    hours = F.floor(F.col("timestamp_ms") / F.lit(3_600_000)).cast("int")
    hour = F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(hours=hours)
    sums = (
        batch.withColumn("hour", hour)
        .groupBy("hour", "coin")
        .agg(F.count(F.lit(1)).alias("_n"), F.sum(F.abs("size_usd")).alias("_vol"))
    )
    write_batch(sums, table, batch_id)


def hourly_volume_from_partials(spark: SparkSession, table: str) -> DataFrame:
    parts = spark.read.parquet(table)
    return parts.groupBy("hour", "coin").agg(
        F.sum("_n").cast("bigint").alias("fills"), C.zero_if_null(F.sum("_vol")).alias("volume")
    )


def flag_unmatched(stream: DataFrame, sentiment: DataFrame) -> DataFrame:
    """Fills that have no classified sentiment day, with the reason; a
    stream-static anti-join against the index days."""
    typed = type_fills(stream)
    days = E.classified_days(sentiment).select(F.col("date").alias("_d")).distinct()
    lost = typed.join(days, typed["trade_date"] == days["_d"], "left_anti")
    return lost.select(
        "trade_id",
        "account",
        "timestamp_ist",
        "received_at",
        "trade_date",
        F.when(F.col("trade_date").isNull(), F.lit("no_time")).otherwise(F.lit("no_sentiment")).alias("reason"),
    )


def alert_unmatched(spark: SparkSession, stream: DataFrame, sentiment: DataFrame, table: str, checkpoint: str) -> DataFrame:
    """Append flagged fills to an alert table with the exactly-once file sink."""
    query = (
        flag_unmatched(stream, sentiment)
        .writeStream.format("parquet")
        .option("path", table)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(table)


__all__ = [
    "fill_stream",
    "run_batches",
    "merge_fill_batch",
    "read_fill_table",
    "ingest_fills",
    "regime_partials",
    "regime_summary_from_partials",
    "update_regime_summary",
    "latest_regime_summary",
    "daily_partials",
    "daily_metrics_from_partials",
    "wallet_partials",
    "wallet_metrics_from_partials",
    "hourly_partials",
    "hourly_volume_from_partials",
    "flag_unmatched",
    "alert_unmatched",
    "incremental_load",
]


# ------------------------------------------------------ batch-wise loading


def _done(spark: SparkSession, progress: str, batch_id: int) -> bool:
    return _is_dir(spark, f"{progress}/batch={batch_id}")


def incremental_load(
    spark: SparkSession, raw: DataFrame, table: str, progress: str, batch_days: int = 30
) -> DataFrame:
    """Load fills into the deduplicated fill table in arrival order, one
    batch of ``batch_days`` arrival days at a time.

    Each finished batch leaves a marker under ``progress``; a restarted load
    skips marked batches and redoes an interrupted one, whose own folder is
    replaced, so nothing is lost or repeated. The batch list holds one small
    integer per batch (bounded by the time span, not by the data).
    """
    day = F.unix_date(F.to_date("received_at"))
    keyed = raw.withColumn("_batch", F.floor(day / F.lit(batch_days)).cast("long"))
    batches = [r["_batch"] for r in keyed.select("_batch").distinct().orderBy("_batch").collect()]
    for b in batches:
        b = -1 if b is None else b  # rows without an arrival time come first
        if _done(spark, progress, b):
            continue
        # A plain range, which the Parquet reader can use to skip other arrivals.
        first, after = (date(1970, 1, 1) + timedelta(days=k * batch_days) for k in (b, b + 1))
        at = lambda d: F.lit(str(d)).cast("timestamp_ntz")
        arrived = (F.col("received_at") >= at(first)) & (F.col("received_at") < at(after))
        merge_fill_batch(raw.where(F.col("received_at").isNull() if b == -1 else arrived), table, b)
        spark.createDataFrame([(b,)], "batch bigint").write.mode("overwrite").parquet(f"{progress}/batch={b}")
    return read_fill_table(spark, table)
