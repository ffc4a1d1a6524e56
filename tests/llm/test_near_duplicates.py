"""Near-duplicate texts and vectors against brute force over all pairs."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from regimekit.llm import minhash, vectors

TEXTS = "doc_id long, text string"


def components(links, nodes):
    root = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def shingle_set(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(found[k : k + 5]) for k in range(max(1, len(found) - 4))} if found else set()


def edited(rng, words, share):
    return " ".join(rng.choice(["x%d" % rng.randrange(10**6), w]) if rng.random() < share else w for w in words)


def test_documents_match_all_pairs(spark):
    rng = random.Random(5)
    texts = [None, "", " \n\t", "one", "One", "one two", "É one", "é one"]
    for size in (6, 40, 120, 700):
        words = ["w%d" % rng.randrange(5000) for _ in range(size)]
        texts += [" ".join(words)] * 3 + [edited(rng, words, share) for share in (0.01, 0.03, 0.05, 0.08, 0.12) for _ in range(12)]
    rows = list(enumerate(texts))
    sets = {i: shingle_set(t) for i, t in rows}
    links = [(a, b) for a in sets for b in sets if a < b and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) > 0]
    root = components(links, sets)
    found = minhash.near_duplicates(spark.createDataFrame(rows, TEXTS).repartition(3)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {i: (len(sets[i]), root[i], root[i] == i) for i in sets}


def test_posterior_bound_keeps_pairs_at_the_threshold():
    for longs, step, miss in (minhash.SHORT, minhash.LONG):
        limits = minhash.most_differences(0.75, longs, step, miss)
        for k, most in enumerate(limits):
            n = 64 * step * (k + 1)
            assert most > n / 8 + 3 * (n * 7 / 64) ** 0.5  # an eighth of the bits differ at 0.75
            assert most < n / 2


def test_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(1)
    base = rng.normal(size=(40, 16))
    x = np.concatenate([base, base[:20] + rng.normal(scale=0.05, size=(20, 16)), base[:10], base[:5] * 7])
    rows = [(i, [float(v) for v in row]) for i, row in enumerate(x)]
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16), (904, []), (905, [1.0]), (906, [float("inf")] * 16)]
    found = {r.vec_id: r for r in vectors.near_duplicates(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    root = components([(a, b) for a, b in zip(*np.nonzero(near), strict=True) if a < b], range(len(x)))
    assert sum(found[i].n_links for i in range(len(x))) >= 0.9 * (near.sum() - len(x))
    assert all(found[i].n_links <= near[i].sum() - 1 for i in range(len(x)))
    assert np.mean([found[i].component_id == root[i] for i in range(len(x))]) >= 0.9
    assert all(found[i].n_links == 0 and found[i].component_id == i and found[i].kept for i, _ in odd)


def test_vectors_that_share_a_direction_are_found_as_often(spark):
    rng = np.random.default_rng(4)
    unit = lambda v: v / np.linalg.norm(v, axis=1, keepdims=True)
    for shared, least in ((0.8, 0.96), (0.97, 1)):
        one = unit(np.sqrt(shared / 32) + np.sqrt(1 - shared) * unit(rng.normal(size=(1000, 32))))
        away = rng.normal(size=one.shape)
        away = unit(away - (away * one).sum(axis=1, keepdims=True) * one)
        x = np.concatenate([one, 0.901 * one + np.sqrt(1 - 0.901**2) * away])
        table = spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(x)], "vec_id long, embedding array<double>")
        found = vectors.near_duplicates(table).agg(F.sum("n_links")).first()[0]
        links = (x @ x.T >= 0.9).sum() - len(x)
        assert least * links <= found <= links


def test_blocks_of_a_large_bucket_count_each_link_once(spark, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK", 7)
    rng = np.random.default_rng(2)
    x = np.ones((40, 8)) + rng.normal(scale=0.01, size=(40, 8))
    x = np.concatenate([x, rng.normal(size=(30, 8))])
    table = spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(x)], "vec_id long, embedding array<double>")
    found = vectors.near_duplicates(table).where(F.col("vec_id") < 40).collect()
    assert {r.component_id for r in found} == {0}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    assert all(r.n_links <= (unit[r.vec_id] @ unit.T >= 0.9).sum() - 1 for r in found)
    assert sum(r.n_links for r in found) >= 0.9 * 40 * 39


@pytest.mark.parametrize("count", [2, 5, 12, 60, 200])
def test_nearly_equal_vectors_are_all_linked(spark, count):
    draw = np.random.default_rng(count)
    x = draw.normal(size=32) + 0.2 * draw.normal(size=(count, 32))
    short = x[:, :7] / 3  # of another length, so compared among themselves
    rows = [(k, v.tolist()) for k, v in enumerate([*x, *short])]
    found = {r.vec_id: r.n_links for r in vectors.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    wanted = []
    for some in (x, short):
        unit = some / np.linalg.norm(some, axis=1, keepdims=True)
        wanted += ((unit @ unit.T >= 0.9).sum(axis=1) - 1).tolist()
    assert sum(found.values()) >= 0.9 * sum(wanted) and all(found[k] <= n for k, n in enumerate(wanted))
