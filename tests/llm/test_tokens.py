"""Packing, token files and byte-level tokens: exact round trips."""

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from regimekit.llm import byte_tokens, packing, token_files, vocabulary
from regimekit.sources.tables import shared_work_dir

ODD = [None, "", " \n", "Don't STOP a1b22!!", "naïve ÀÉ ß Ø× ÷ ª µ", "日本語 İstanbul ΟΔΥΣ 𝒳", "é \x1cab <|endoftext|>", "ﬁ ''''s'd"]
TEXTS = [(i, t) for i, t in enumerate(ODD)] + [(20 + k, f"word{k} of many words, " * (k * 37 % 900)) for k in range(40)]


def expected(end):
    tokenizer = Tokenizer.from_file(vocabulary.path_of(vocabulary.WORD_FILE))
    tokenizer.encode_special_tokens = True
    return {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, end] for i, t in TEXTS}


def test_packed_pieces_rebuild_the_documents(spark):
    window = 256
    rows = packing.packed(spark.createDataFrame(TEXTS, "doc_id long, text string").repartition(2), 2, window=window).collect()
    documents, sequences = {}, {}
    for r in sorted(rows, key=lambda r: r.start):
        assert len(documents.setdefault(r.doc_id, [])) == r.start
        documents[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
    assert documents == expected(2)
    for r in sorted(rows, key=lambda r: r.offset):
        assert sequences.setdefault(r.sequence_id, 0) == r.offset
        sequences[r.sequence_id] += r.length
    assert all(n <= window and n & (n - 1) == 0 for n in sequences.values())


@given(st.lists(st.integers(1, 60), min_size=1, max_size=12), st.integers(1, 90))
@settings(max_examples=200, deadline=None)
def test_chosen_pieces_fill_a_window_closest_to_capacity(lengths, room):
    pool = packing.Pool()
    for k, length in enumerate(lengths):
        pool.add((k, 0, b"\0" * 4 * length, length))
    sums = {0}
    for length in lengths:
        sums |= {s + length for s in sums}
    chosen = pool.closest(room)
    assert sum(chosen) == max(s for s in sums if s <= room)
    assert all(chosen.count(n) <= lengths.count(n) for n in chosen)


def test_token_files_return_the_documents_in_order(spark):
    table = spark.createDataFrame(TEXTS, "doc_id long, text string").repartition(3)
    rows = token_files.read(token_files.write(table, shared_work_dir(spark, "test"), 1)).collect()
    start = 0
    for r, (i, ids) in zip(sorted(rows, key=lambda r: r.doc_id), sorted(expected(1).items()), strict=True):
        assert (r.doc_id, r.start, r.n_tokens, np.frombuffer(r.ids, "<u4").tolist()) == (i, start, len(ids), ids)
        start += len(ids)


@given(st.lists(st.one_of(st.integers(0, 300), st.integers(0, 2**32 - 1)), min_size=1, max_size=300))
@settings(max_examples=200, deadline=None)
def test_blocks_round_trip(ids):
    data = token_files.pack(np.array(ids, "<u4"))
    assert token_files.unpack(data, len(ids)).tolist() == ids


def test_one_document_is_read_without_the_others():
    out = pa.BufferOutputStream()
    writer = token_files.Writer(out)
    documents = [np.arange(k * 100, dtype="<u4") for k in range(200)]
    # close() also closes the stream, so the bytes are taken from a copy of its writes
    parts, writer.out = [], type("Out", (), {"write": lambda _, d: parts.append(bytes(d)), "close": lambda _: None})()
    for k, ids in enumerate(documents):
        writer.add(k, ids.tobytes())
    writer.close()
    reader = token_files.Reader(pa.BufferReader(b"".join(parts)))
    assert reader.ids(137) == documents[137].tobytes() and reader.ids(0) == b""


def test_byte_tokens_match_the_reference_encoder(spark, monkeypatch):
    long = " ".join(f"Wort{k}, d'un  {k * 7919}\n\n" for k in range(9000)) + " " * 700 + "x" * 900
    rows = [*TEXTS, (99, long), (99, long)]
    _, by_id = vocabulary.byte_vocabulary(vocabulary.path_of(vocabulary.BYTE_FILE))
    encoding = tiktoken.Encoding(
        "test", pat_str=vocabulary.PATTERN, mergeable_ranks={b: i for i, b in enumerate(by_id)}, special_tokens={}
    )
    found = byte_tokens.encoded(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(found) == len(rows)
    texts = dict(rows)
    for r in found:
        text = texts[r.doc_id] or ""
        assert np.frombuffer(r.ids, "<u4").tolist() == encoding.encode_ordinary(text)
        assert r.decoded == text.encode()


@given(st.text(alphabet="ab '\nsrelv1,é", max_size=300), st.integers(8, 40), st.integers(5, 12))
@settings(max_examples=400, deadline=None)
def test_stitched_chunks_split_like_the_whole_text(text, size, overlap):
    parts = byte_tokens.chunks(text, size, overlap)
    starts = [np.fromiter(byte_tokens.boundaries(p), np.int64) for p in parts]
    assert [p for p in byte_tokens.stitch(parts, starts, size) if p] == regex.findall(vocabulary.PATTERN, text)
