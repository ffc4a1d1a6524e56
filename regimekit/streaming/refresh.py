"""Daily results that are brought up to date as fills and index revisions arrive.

Each refresh adds a part of its own to three tables: new fills, revised index days
and restated daily results. It counts once its name is in the log,
which is written last, so a refresh that was stopped leaves no trace in the
results and is simply done again. Fills of earlier refreshes are read only to
recognize repeats, and only in the months that the new ones touch.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regimekit.functions import columns as C
from regimekit.functions.keys import join_on_keys
from regimekit.operators.quality import dedupe_fills
from regimekit.schema import FILL_IDENTITY, FILL_SCHEMA
from regimekit.sources.fills import type_fills
from regimekit.sources.tables import exists, store
from regimekit.streaming.fills import event_month

INDEX = "date date, timestamp bigint, classification string"
DAILY = "date date, classification string, closes bigint, pnl double, refresh int"


def finished(spark: SparkSession, work: str) -> list[str]:
    """Names of the refreshes done in a work folder, oldest first."""
    if not exists(spark, f"{work}/log"):
        return []
    log = spark.read.schema("refresh int, part string").parquet(f"{work}/log")
    return [r.part for r in log.orderBy("refresh").collect()]


def latest(index: DataFrame) -> DataFrame:
    """The last publication for each date; of several at one time, the one with the
    smallest class, none last."""
    text = F.col("classification")
    best = F.min(F.struct((-F.col("timestamp")).alias("t"), text.isNull().alias("none"), text.alias("text")))
    return index.groupBy("date").agg(best.alias("b")).select("date", (-F.col("b.t")).alias("timestamp"), F.col("b.text").alias("classification"))


def daily_results(spark: SparkSession, work: str) -> DataFrame:
    """The stored daily table as it stands: each date as last restated. Dates
    without a class keep their closes for the day when one is published."""
    return _newest(_stored(spark, work, finished(spark, work), "daily", DAILY)).where("classification is not null")


def _stored(spark: SparkSession, work: str, parts: list[str], table: str, schema) -> DataFrame:
    none = spark.createDataFrame([], schema)
    if not parts:
        return none
    read = spark.read.schema(schema).option("basePath", f"{work}/{table}")
    return read.parquet(*(f"{work}/{table}/part={p}" for p in parts)).select(none.columns)


def _newest(daily: DataFrame) -> DataFrame:
    row = F.max_by(F.struct("classification", "closes", "pnl"), "refresh")
    return daily.groupBy("date").agg(row.alias("r")).select("date", "r.*")


def refresh(raw: DataFrame, publications: DataFrame, work: str) -> DataFrame:
    """Take in raw fills and index publications; return the days whose class or
    number of closes changed, with both states.

    Fills and publications that are stored already change nothing.
    """
    spark, work = raw.sparkSession, work.rstrip("/")
    done = finished(spark, work)
    part = uuid.uuid4().hex

    fresh = raw.withColumn("event_month", event_month(F.col("timestamp_ms")))
    months = [r[0] for r in fresh.select("event_month").distinct().collect()]
    schema = spark.createDataFrame([], FILL_SCHEMA).withColumn("event_month", F.lit(None).cast("date")).schema
    known = _stored(spark, work, done, "fills", schema).where(F.col("event_month").isin(months))
    new = join_on_keys(dedupe_fills(raw), known.select(*FILL_IDENTITY), FILL_IDENTITY, "left_anti")
    new.withColumn("event_month", event_month(F.col("timestamp_ms"))).write.partitionBy("event_month").parquet(f"{work}/fills/part={part}")
    added = (
        type_fills(_stored(spark, work, [part], "fills", schema))
        .where(F.col("trade_date").isNotNull() & C.is_close(F.col("closed_pnl")))
        .groupBy(F.col("trade_date").alias("date"))
        .agg(F.count(F.lit(1)).alias("added"), C.zero_if_null(F.sum("closed_pnl")).alias("added_pnl"))
    )

    before = latest(_stored(spark, work, done, "index", INDEX))
    revised = latest(before.unionByName(publications.select(*before.columns))).exceptAll(before)
    revised = store(revised, f"{work}/index/part={part}")

    had = _newest(_stored(spark, work, done, "daily", DAILY)).select("date", F.col("closes").alias("had"), F.col("pnl").alias("had_pnl"))
    was = before.select("date", F.col("classification").alias("old_classification"))
    now = revised.select("date", F.col("classification").alias("revised"), F.lit(True).alias("is_revised"))
    days = added.join(now, "date", "full").join(was, "date", "left").join(had, "date", "left")
    days = days.fillna(0, ["added", "added_pnl", "had", "had_pnl"]).select(
        "date",
        F.when(F.col("is_revised"), F.col("revised")).otherwise(F.col("old_classification")).alias("classification"),
        (F.col("had") + F.col("added")).alias("closes"),
        (F.col("had_pnl") + F.col("added_pnl")).alias("pnl"),
        F.lit(len(done)).alias("refresh"),
        "old_classification",
        "had",
        "had_pnl",
    )
    changed = (F.col("had") != F.col("closes")) | ~F.col("classification").eqNullSafe(F.col("old_classification"))
    days = store(days.where(changed), f"{work}/daily/part={part}")
    spark.createDataFrame([(len(done), part)], "refresh int, part string").coalesce(1).write.mode("append").parquet(f"{work}/log")

    def state(label: str, text: str, closes: str, pnl: str):
        classed = F.col(text).isNotNull()
        count = F.when(classed, F.col(closes)).otherwise(0).alias(f"{label}_close_trades")
        return F.col(text).alias(f"{label}_classification"), count, F.when(classed, F.col(pnl)).otherwise(0.0).alias(f"{label}_total_pnl")

    old, new = state("old", "old_classification", "had", "had_pnl"), state("new", "classification", "closes", "pnl")
    both = days.select("date", *(c for pair in zip(old, new, strict=True) for c in pair))
    return both.where("old_close_trades > 0 or new_close_trades > 0")
