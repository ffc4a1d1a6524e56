"""Column names, types and fixed vocabularies shared across the library."""

from __future__ import annotations

from pyspark.sql import types as T

# The five sentiment regimes in report order (ordinal 1..5).
REGIMES = ["Extreme Fear", "Fear", "Neutral", "Greed", "Extreme Greed"]

# Column names of the per-regime PnL columns of the wallet table, in regime order.
REGIME_COLUMNS = ["extreme_fear", "fear", "neutral", "greed", "extreme_greed"]

# Regimes that make up the fear and greed buckets of the antifragility score.
FEAR_REGIMES = ["Extreme Fear", "Fear"]
GREED_REGIMES = ["Greed", "Extreme Greed"]

# Day-first India wall-clock time of a fill; zero padding is optional.
TRADE_TIME_FORMAT = "d-M-yyyy H:m"

# Date text of the sentiment index.
SENTIMENT_DATE_FORMAT = "yyyy-MM-dd"

# Every direction text the exchange export is known to emit, lower-cased.
KNOWN_DIRECTIONS = [
    "open long",
    "close long",
    "open short",
    "close short",
    "buy",
    "sell",
    "long > short",
    "short > long",
    "settlement",
    "spot dust conversion",
    "auto-deleveraging",
    "liquidated isolated short",
    "liquidated cross long",
    "liquidated cross short",
    "partial close long",
    "partial close short",
]

FILL_SCHEMA = T.StructType(
    [
        T.StructField("account", T.StringType()),
        T.StructField("coin", T.StringType()),
        T.StructField("execution_price", T.DoubleType()),
        T.StructField("size_tokens", T.DoubleType()),
        T.StructField("size_usd", T.DoubleType()),
        T.StructField("side", T.StringType()),
        T.StructField("timestamp_ist", T.StringType()),
        T.StructField("start_position", T.DoubleType()),
        T.StructField("direction", T.StringType()),
        T.StructField("closed_pnl", T.DoubleType()),
        T.StructField("transaction_hash", T.StringType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("crossed", T.BooleanType()),
        T.StructField("fee", T.DoubleType()),
        T.StructField("trade_id", T.LongType()),
        T.StructField("timestamp_ms", T.LongType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)

FILL_COLUMNS = [f.name for f in FILL_SCHEMA.fields]

# Columns that identify one fill: everything but the arrival time.
FILL_IDENTITY = [c for c in FILL_COLUMNS if c != "received_at"]

# Header names of the exchange's comma-separated export, mapped to our columns.
CSV_HEADERS = {
    "Account": "account",
    "Coin": "coin",
    "Execution Price": "execution_price",
    "Size Tokens": "size_tokens",
    "Size USD": "size_usd",
    "Side": "side",
    "Timestamp IST": "timestamp_ist",
    "Start Position": "start_position",
    "Direction": "direction",
    "Closed PnL": "closed_pnl",
    "Transaction Hash": "transaction_hash",
    "Order ID": "order_id",
    "Crossed": "crossed",
    "Fee": "fee",
    "Trade ID": "trade_id",
    "Timestamp": "timestamp_ms",
}

# Text tokens the export uses for a missing value.
MISSING_TOKENS = ["NA", "NaN", "null"]

# Columns of the enriched fill table, in output order.
ENRICHED_COLUMNS = [
    "trade_id",
    "account",
    "coin",
    "date",
    "classification",
    "value",
    "direction",
    "side",
    "exposure_side",
    "size_usd",
    "closed_pnl",
    "abs_notional",
    "is_close",
    "is_win",
    "roi_trade",
]
