"""Fill sources: the typed fill table and the exchange's comma-separated export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from regimekit.functions import columns as C
from regimekit.schema import CSV_HEADERS, FILL_COLUMNS, FILL_SCHEMA, MISSING_TOKENS
from regimekit.sources.tables import read_table, table_path

# Columns every consumer of the fill table needs.
REQUIRED_FILL_COLUMNS = [
    "account",
    "coin",
    "timestamp_ist",
    "direction",
    "side",
    "size_usd",
    "closed_pnl",
]


def check_columns(df: DataFrame, required: list[str], source: str) -> None:
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"{source} lacks required columns {missing}")


def type_fills(raw: DataFrame, source: str = "fills") -> DataFrame:
    """Bind the fill columns by name, cast them to their types, turn NaN PnL
    into null and add ``trade_date``. Extra columns are dropped and column
    order does not matter; a missing required column is an error naming the
    source. Invalid time text fails the job with an error naming the source.
    """
    check_columns(raw, REQUIRED_FILL_COLUMNS, source)
    cols = []
    for field in FILL_SCHEMA.fields:
        if field.name in raw.columns:
            c = F.col(field.name).cast(field.dataType)
        else:
            c = F.lit(None).cast(field.dataType)
        if field.name == "closed_pnl":
            c = C.clean_pnl(c)
        cols.append(c.alias(field.name))
    typed = raw.select(*cols)
    return typed.withColumn("trade_date", C.trade_date(F.col("timestamp_ist"), source))


def load_fills(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed fill table with ``trade_date``, from ``fills.parquet``."""
    return type_fills(raw_fills(spark, tables_dir), table_path(tables_dir, "fills"))


def raw_fills(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fill table exactly as exported, with its 17 columns."""
    raw = read_table(spark, tables_dir, "fills")
    check_columns(raw, FILL_COLUMNS, table_path(tables_dir, "fills"))
    return raw.select(*FILL_COLUMNS)


def read_fills_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the exchange's headed comma-separated fill export.

    Columns bind by header name in any order; unknown headers are ignored.
    Empty fields and the tokens ``NA``, ``NaN`` and ``null`` read as null and
    all other text is kept exactly, spaces included. An unreadable file or a
    missing required header fails with an error naming the path. The result
    has the typed fill columns plus ``trade_date``.
    """
    try:
        text = (
            spark.read.option("header", True)
            .option("escape", '"')
            .option("multiLine", False)
            .option("inferSchema", False)
            .csv(path)
        )
    except AnalysisException as exc:
        raise RuntimeError(f"cannot read fills from {path}: {exc}") from exc
    required = [h for h, c in CSV_HEADERS.items() if c in REQUIRED_FILL_COLUMNS]
    missing = [h for h in required if h not in text.columns]
    if missing:
        raise ValueError(f"fills file {path} lacks required headers {missing}")
    renamed = text.select(
        *[
            F.when(
                C.non_empty(F.col(f"`{h}`")) & ~F.col(f"`{h}`").isin(*MISSING_TOKENS),
                F.col(f"`{h}`"),
            ).alias(c)
            for h, c in CSV_HEADERS.items()
            if h in text.columns
        ]
    )
    return type_fills(renamed, path)
