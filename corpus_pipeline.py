"""From raw documents to packed training sequences, in four stages.

1. quality rules: documents that they reject go;
2. near duplicates: one document of each group stays;
3. secrets: credentials in the texts are replaced by ``[SECRET]``;
4. packing: the texts are tokenised and packed into sequences.

A stage takes ``(spark, documents, tables_dir)``. All but the last return the
columns of the documents they get. ``run`` writes each result to the shared work
folder, and the next stage starts from the written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regimekit.functions.keys import join_on_keys
from regimekit.llm import minhash, packing, quality, secrets
from regimekit.sources.tables import materialize, read_table


def keep_good(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that pass the quality rules."""
    return quality.judged(documents).where("kept").select("doc.*")


def keep_one_of_each(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates, that with the smallest id.

    Of rows that share an id (or have none) and the words of their texts, one stays, so
    a table loaded twice gives what it gives once.
    """
    dropped = minhash.near_duplicates(documents).where("not kept").select("doc_id").distinct()
    rows = documents.join(dropped, "doc_id", "left_anti").select(documents.columns)
    repeated = rows.groupBy("doc_id").count().where("count > 1").select("doc_id")
    words = F.sha2(F.lower(F.regexp_replace(F.trim(F.coalesce(F.col("text").cast("string"), F.lit(""))), r"[ \t-\r]+", " ")), 256)
    one = join_on_keys(rows, repeated, ["doc_id"], "left_semi").select(F.struct("*").alias("row"), "doc_id", words.alias("words"))
    one = one.dropDuplicates(["doc_id", "words"]).select("row.*")
    return join_on_keys(rows, repeated, ["doc_id"], "left_anti").union(one)


def redact_secrets(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with secrets replaced and the length brought up to date."""
    rows = secrets.with_secrets(documents, documents.columns, redact=True)
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    changed = F.size("secrets") > 0
    return rows.select(
        *(F.when(changed, new[c]).otherwise(F.col("doc")[c]).alias(c) if c in new else F.col("doc")[c].alias(c) for c in documents.columns)
    )


def pack(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Pieces of the documents, by sequence and place, with their token ids."""
    return packing.packed(documents, end_id=2)


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_one_of_each),
    ("secrets", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    rows = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        rows = materialize(stage(spark, rows, tables_dir), name.replace(" ", "-"))
    return rows
