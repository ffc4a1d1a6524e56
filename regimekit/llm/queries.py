"""One job for each corpus operator, over the tables of a folder.

Each takes ``(spark, tables_dir)``, applies its operator to the whole table
with production parameters, and returns one row for each input row (or piece),
with digests in place of long values so that results are easy to compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regimekit.llm import (
    byte_tokens,
    divergence,
    filter_audit,
    licenses,
    minhash,
    packing,
    quality,
    secrets,
    token_files,
    url_filters,
    vectors,
    warc,
    wrappers,
)
from regimekit.sources.tables import read_table, shared_work_dir


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of each document and whether it is the one kept."""
    return minhash.near_duplicates(read_table(spark, tables_dir, "documents"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text counts of each document and the verdict of the quality rules."""
    documents = read_table(spark, tables_dir, "documents")
    rows = quality.judged(documents, ["doc_id", "lang", "source"])
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return rows.select("doc.doc_id", *counts, "base_failed", "kept", "distance")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials found in each document: counts by kind and all spans."""
    documents = read_table(spark, tables_dir, "documents")
    base = [rule.kind for rule in secrets.BASE_RULES]
    rows = secrets.with_secrets(documents, ["doc_id"]).withColumn("base", F.filter("secrets", lambda s: s.kind.isin(base)))
    count = lambda kind: F.size(F.filter("base", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    return rows.select(
        "doc.doc_id",
        *(count(kind) for kind in base),
        F.sha2(secrets.as_text(F.col("base")), 256).alias("base_sha256"),
        secrets.as_text(F.col("secrets")).alias("spans"),
    )


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences."""
    pieces = packing.packed(read_table(spark, tables_dir, "documents"), end_id=2)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def token_id_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token-id files, read them back and list them."""
    path = shared_work_dir(spark, "token-ids")
    files = token_files.write(read_table(spark, tables_dir, "documents"), path, end_id=1)
    return token_files.read(files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def byte_level_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode all documents with a byte-level vocabulary and decode them again."""
    rows = byte_tokens.encoded(read_table(spark, tables_dir, "documents"))
    return rows.select(
        "doc_id",
        F.expr("octet_length(ids) div 4").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages as WARC archives, read them back and list the records."""
    index = warc.write(read_table(spark, tables_dir, "pages"), shared_work_dir(spark, "archives"))
    return warc.read(index).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence phrases and notices found in each document."""
    return licenses.scanned(read_table(spark, tables_dir, "documents"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of each page."""
    rows = wrappers.main_text(read_table(spark, tables_dir, "pages"))
    return rows.withColumn("n_chars", F.length("text").cast("long"))


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The links, near-duplicate group and kept mark of each vector."""
    return vectors.near_duplicates(read_table(spark, tables_dir, "embeddings"))


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the word use of each source differs from others of its language."""
    return divergence.divergence(read_table(spark, tables_dir, "documents"))


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each document filter removes, in every order of applying them."""
    return filter_audit.interactions(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's url is allowed, by rules or by its host's templates."""
    return url_filters.judged(read_table(spark, tables_dir, "pages"))
