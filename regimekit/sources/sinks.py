"""Writers for result tables and the insight document.

Tables are written as headed comma-separated text, one folder per table,
replacing earlier output; the insight document as one JSON record with null
fields kept. Small tables are written as a single file; the wallet table,
which grows with the number of wallets, keeps its partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_csv(df: DataFrame, path: str, single_file: bool = True) -> None:
    """Write ``df`` as headed CSV under ``path``, overwriting. Nulls become
    empty fields, empty text is quoted, doubles keep full precision."""
    out = df.coalesce(1) if single_file else df
    (
        out.write.mode("overwrite")
        .option("header", True)
        .option("escape", '"')
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("dateFormat", "yyyy-MM-dd")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_csv(spark, path: str, schema) -> DataFrame:
    """Read a table written by ``write_csv`` back with its schema. An
    unquoted empty field is null and a quoted one (``""``) empty text: the
    null marker is set to a character that never occurs, so the parser's own
    distinction between the two is kept."""
    return (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("nullValue", "\u0000")
        .option("enforceSchema", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .schema(schema)
        .csv(path)
    )


def write_json_record(df: DataFrame, path: str) -> None:
    """Write a one-row DataFrame as one JSON object, null fields kept."""
    df.coalesce(1).write.mode("overwrite").option("ignoreNullFields", False).json(path)


def write_counted(df: DataFrame, path: str, single_file: bool = True, total: str | None = None) -> tuple[int, float | None]:
    """Write ``df`` as CSV and return its row count and the sum of ``total``.

    The table is persisted for the write and the count, so it is computed
    once; the count and sum are one aggregation over the persisted rows."""
    cached = df.persist()
    try:
        write_csv(cached, path, single_file)
        aggs = [F.count(F.lit(1)).alias("n")]
        aggs.append(F.sum(total).alias("t") if total else F.lit(None).cast("double").alias("t"))
        row = cached.agg(*aggs).first()
        return int(row["n"]), (float(row["t"]) if row["t"] is not None else None)
    finally:
        cached.unpersist()
