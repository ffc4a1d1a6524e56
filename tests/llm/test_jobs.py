"""Every corpus job on an empty table and on a messy one, and the whole pipeline."""

import random

import pytest

import corpus_pipeline
from regimekit.llm import queries

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, kept string, n_words string, row int"
PAGES = "page_id long, url string, html string, host string, wrapper string"
VECTORS = "vec_id long, embedding array<float>, label int, id string, component string"
JOBS = [
    queries.near_duplicate_documents, queries.page_texts, queries.packed_sequences, queries.token_id_files,
    queries.byte_level_tokens, queries.document_quality, queries.page_archives, queries.document_licenses,
    queries.near_duplicate_vectors, queries.document_secrets,
]


def write(spark, folder, documents, pages, vectors):
    for name, rows, schema in (("documents", documents, DOCUMENTS), ("pages", pages, PAGES), ("embeddings", vectors, VECTORS)):
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    return write(spark, tmp_path_factory.mktemp("empty"), [], [], [])


@pytest.fixture(scope="module")
def messy(spark, tmp_path_factory):
    text = " ".join(f"word{k}" for k in range(120))
    documents = [(i, t, lang, "s", 1, "x", "y", 0) for i, t, lang in [
        (1, text, "en"), (1, text, "en"), (None, text, None), (None, None, None), (2, None, "en"), (3, "", "en"),
        (3, "other text", "de"), (4, text + " password=made1up2", "en"),  # a made-up password
    ]]
    pages = [(1, "http://h/1", "<p>a", "h", "w"), (1, "http://h/1", "<p>a", "h", "w"), (None, None, None, None, None), (2, "", "<<<>", "", "")]
    vectors = [(1, [1.0, 0.0], 0, "a", "b"), (1, [1.0, 0.0], 0, "a", "b"), (None, [1.0, 0.0], 0, "a", "b"), (2, None, None, None, None)]
    return write(spark, tmp_path_factory.mktemp("messy"), documents, pages, vectors)


@pytest.mark.parametrize("job", JOBS, ids=lambda f: f.__name__)
def test_empty_tables_give_empty_results(spark, empty, job):
    assert job(spark, empty).count() == 0


@pytest.mark.parametrize("job", JOBS, ids=lambda f: f.__name__)
def test_messy_rows_are_all_returned(spark, messy, job):
    rows = job(spark, messy).collect()
    firsts = [r for r in rows if "sequence_id" not in r or r.start == 0]  # packing gives several pieces of a document
    assert len(firsts) == (8 if "doc_id" in rows[0] else 4)


def test_pipeline_keeps_one_redacted_copy(spark, messy, empty):
    documents = spark.read.parquet(f"{messy}/documents.parquet")
    rows = documents
    for _, stage in corpus_pipeline.STAGES[:-1]:
        rows = stage(spark, rows, messy)
        assert rows.columns == documents.columns
    found = rows.collect()
    assert {r.doc_id for r in found} == {None, 1}
    assert corpus_pipeline.run(spark, messy).select("doc_id").distinct().count() == 2
    assert corpus_pipeline.run(spark, empty).count() == 0


def test_a_table_loaded_twice_gives_the_same_sequences(spark, tmp_path):
    rng = random.Random(9)
    text = lambda: " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 9))) for _ in range(90))
    same = text()
    rows = [(k, text(), "en", "s", 1, "x", "y", 0) for k in range(20)]
    rows += [(30, same, "en", "s", 1, "x", "y", 0)] * 3 + [(31, same, "en", "s", 1, "x", "y", 0), (None, text(), "en", "s", 1, "x", "y", 0)]

    def packed(folder, rows):
        pieces = corpus_pipeline.run(spark, write(spark, tmp_path / folder, rows, [], [])).collect()
        ids: dict = {}
        for r in sorted(pieces, key=lambda r: r.start):  # a row that came twice would give its ids twice
            ids[r.doc_id] = ids.get(r.doc_id, b"") + bytes(r.ids)
        return ids

    once = packed("once", rows)
    assert len(once) == 22 and packed("twice", rows * 2) == once
