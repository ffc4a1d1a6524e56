"""Open positions kept current in Spark's streaming state.

The state holds the latest fill of each wallet and coin, and of each coin, whatever
order fills arrive in. It lies in the query's checkpoint, so a stopped job resumes
with it. Each micro-batch writes the positions that it changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regimekit.operators.drawdown import utc_time
from regimekit.sources.tables import exists
from regimekit.streaming.fills import fill_stream, write_batch

LATEST = "struct<timestamp_ms:long,trade_id:long,{}:double>"


def _keep_latest(stream: DataFrame, keys: list[str], value: str, table: str, checkpoint: str) -> None:
    """Take in all that is available; of each key the latest fill counts, then the
    largest ``trade_id``, then the largest value."""
    latest = stream.groupBy(*keys).agg(F.max(F.struct("timestamp_ms", "trade_id", value)).alias("latest"))
    query = latest.writeStream.outputMode("update").foreachBatch(lambda rows, number: write_batch(rows, table, number))
    query.option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()


def _latest(spark: SparkSession, table: str, keys: list[str], value: str) -> DataFrame:
    schema = f"{', '.join(f'{k} string' for k in keys)}, latest {LATEST.format(value)}"
    rows = spark.read.schema(schema).parquet(table) if exists(spark, table) else spark.createDataFrame([], schema)
    return rows.groupBy(*keys).agg(F.max("latest").alias("latest")).select(*keys, "latest.*")


def update_open_positions(spark: SparkSession, source: str, table: str, checkpoint: str, max_files: int | None = None) -> None:
    """Take the fills that have arrived since the last call into the position table."""
    fills = fill_stream(spark, source, max_files)
    side = F.lower("side")
    change = F.when(side == "buy", F.col("size_tokens")).otherwise(-F.col("size_tokens"))
    moves = fills.where(F.col("account").isNotNull() & side.isin("buy", "sell"))
    moves = moves.withColumn("position", F.round(F.col("start_position") + change, 6))
    _keep_latest(moves, ["account", "coin"], "position", f"{table}/positions", f"{checkpoint}/positions")
    _keep_latest(fills, ["coin"], "execution_price", f"{table}/prices", f"{checkpoint}/prices")


def open_positions(spark: SparkSession, table: str) -> DataFrame:
    """(account, coin, position, exposure_usd, last_fill_at) of every position other than
    0; short ones are negative. Exposure is at the coin's latest price by any wallet."""
    held = _latest(spark, f"{table}/positions", ["account", "coin"], "position").where("position != 0")
    prices = _latest(spark, f"{table}/prices", ["coin"], "execution_price").select("coin", "execution_price")
    exposure = (F.col("position") * F.col("execution_price")).alias("exposure_usd")
    return held.join(prices, "coin").select("account", "coin", "position", exposure, utc_time(F.col("timestamp_ms")).alias("last_fill_at"))
