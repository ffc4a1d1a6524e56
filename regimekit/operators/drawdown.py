"""The deepest fall of each wallet's running result.

A wallet's running total is taken within each day and then over its days. Sum and
highest level of a day are all that later days need of it, so a wallet with a large
share of all fills is spread over as many tasks as it has days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regimekit.functions import columns as C
from regimekit.sources.tables import materialize

_AMOUNT = "decimal(38,6)"


def utc_time(ms: Column) -> Column:
    """Milliseconds since 1970 as UTC time without zone, in any session time zone."""
    seconds = (ms.cast("decimal(17,0)") / 1000).cast("decimal(18,6)")
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)


def wallet_max_drawdown(fills: DataFrame) -> DataFrame:
    """Per account: total PnL, the most by which the running total ever lay below its
    highest earlier level (the starting 0 included), and when.

    ``fills`` are without repeats. PnL counts to six decimals, exactly. ``peak_at`` is
    the last time at the highest level before the lowest point ``trough_at``, null if
    only the start was as high; ``recovered_at`` is the first time back at that level.
    """
    pnl = F.round(C.clean_double(F.col("closed_pnl")), 6).cast(_AMOUNT)
    changes = fills.where("account is not null").select("account", "timestamp_ms", pnl.alias("pnl"), (F.col("closed_pnl") != 0).alias("counts"))
    changes = changes.where("pnl is not null and counts").groupBy("account", "timestamp_ms").agg(F.sum("pnl").cast(_AMOUNT).alias("pnl"))
    changes = changes.withColumn("day", F.floor(F.col("timestamp_ms") / 86_400_000))
    within = Window.partitionBy("account", "day").orderBy("timestamp_ms").rowsBetween(Window.unboundedPreceding, 0)
    rows = changes.withColumn("run", F.sum("pnl").over(within).cast(_AMOUNT))
    rows = materialize(rows.withColumn("top", F.max("run").over(within)), "running-totals")

    none = F.lit(0).cast(_AMOUNT)
    earlier = Window.partitionBy("account").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = rows.groupBy("account", "day").agg(F.sum("pnl").cast(_AMOUNT).alias("sum"), F.max("run").alias("day_top"))
    days = days.withColumn("before", F.coalesce(F.sum("sum").over(earlier), none).cast(_AMOUNT))
    highest = F.max(F.col("before") + F.col("day_top")).over(earlier)
    days = materialize(days.withColumn("peak_before", F.greatest(none, F.coalesce(highest, none)).cast(_AMOUNT)), "running-days")

    total = (F.col("before") + F.col("run")).cast(_AMOUNT).alias("total")
    placed = rows.join(days, ["account", "day"]).select(
        "account", "timestamp_ms", total, F.greatest("peak_before", (F.col("before") + F.col("top")).cast(_AMOUNT)).alias("peak")
    )
    worst = F.min(F.struct((F.col("total") - F.col("peak")).alias("fall"), F.col("timestamp_ms").alias("trough"), "peak")).alias("worst")
    falls = materialize(placed.groupBy("account").agg(worst).select("account", "worst.*"), "falls")

    # Each day of a wallet gets its fall, so the wallet's rows stay spread out.
    found = rows.join(days.join(falls, "account"), ["account", "day"]).select("account", "timestamp_ms", total, "fall", "trough", "peak")
    when = lambda condition: F.when(condition, F.col("timestamp_ms"))
    times = found.where("fall < 0 and total >= peak").groupBy("account").agg(
        F.max(when(F.col("timestamp_ms") < F.col("trough"))).alias("peak_at"), F.min(when(F.col("timestamp_ms") > F.col("trough"))).alias("recovered_at")
    )
    totals = days.groupBy("account").agg(F.sum("sum").cast("double").alias("total_pnl"))
    return totals.join(falls, "account").join(times, "account", "left").select(
        "account", "total_pnl", (-F.col("fall")).cast("double").alias("max_drawdown"),
        utc_time(F.col("peak_at")).alias("peak_at"),
        utc_time(F.when(F.col("fall") < 0, F.col("trough"))).alias("trough_at"),
        utc_time(F.col("recovered_at")).alias("recovered_at"),
    )
