"""Source divergence, filter interactions and url verdicts against plain versions of them."""

import re
from collections import Counter
from itertools import permutations

import numpy as np
import pytest

from regimekit.llm import divergence, filter_audit, url_filters

WORDS = ["alpha", "Beta", "gamma", "été", "x1y", "STOP", "the", "of", "#", "a&b"]


@pytest.fixture(scope="module")
def documents(spark):
    """Made-up texts, some repeated, with nulls, an empty source and a very long text."""
    draw = np.random.default_rng(5)
    rows = [
        (k, " ".join(draw.choice(WORDS, int(draw.integers(1, 400)), p=None)), str(draw.choice(["en", "de"])), str(draw.choice(["a", "b", "c"])), 0, 9)
        for k in range(60)
    ]
    rows += [(100, rows[3][1], "en", "b", 0, 9), (101, rows[3][1], "de", "a", 0, 9), (101, rows[3][1], "de", "a", 0, 9)]
    rows += [(102, None, None, None, 0, 9), (103, "", "fr", "z", 0, 9), (104, "one two", "fr", None, 0, 9)]
    rows += [(105, "long words here " * 700_000 + "END", "en", "a", 0, 9), (None, rows[3][1], "en", "a", 0, 9)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n long, fails int")


def plain_divergence(rows, listed):
    docs, counts, groups = Counter(), {}, set()
    for r in rows:
        lang, source = r.lang or "", r.source or ""
        folded = re.sub("[A-Z]", lambda m: m[0].lower(), r.text or "")
        terms = re.findall("[^\x00-\x40\x5B-\x60\x7B-\x7F]+", folded)
        groups.add((lang, source))
        counts.setdefault((lang, source), Counter()).update(terms)
        docs.update((lang, t) for t in set(terms))
    out = []
    for lang in {g[0] for g in groups}:
        kept = sorted(t for (x, t), n in docs.items() if x == lang and n >= 3)
        own = {s: counts[lang, s] for x, s in groups if x == lang}

        def priced(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 1) // (total + len(kept)) for t in kept}

        whole = priced(sum(own.values(), Counter()))
        for source, count in own.items():
            p = priced(count)
            f = lambda q: {t: (p[t] - q[t]) ** 2 // q[t] for t in kept}
            pairs = [(o, sum(f(priced(c)).values())) for o, c in own.items() if o != source]
            terms = [(t, f(whole)[t]) for t in kept if count[t] and p[t] > whole[t]]
            for part, found, most in (("pair", pairs, None), ("term", terms, listed)):
                found.sort(key=lambda x: (-x[1], x[0].encode()))
                out += [(lang, source, part, t, v, k + 1) for k, (t, v) in enumerate(found[:most])]
    return sorted(out)


@pytest.mark.parametrize("block", [1, 3, 200_000])
def test_divergence_equals_a_plain_count(documents, monkeypatch, block):
    monkeypatch.setattr(divergence, "BLOCK", block)
    found = sorted(tuple(r) for r in divergence.divergence(documents, listed=2).collect())
    assert found == plain_divergence(documents.collect(), listed=2)


def test_shares_are_exact_for_very_large_counts():
    n = np.array([0, 7, 10**12, 10**15 - 1])
    assert divergence.shares(n, 10**15, 12_345).tolist() == [1 + 10**9 * (int(x) + 1) // (10**15 + 12_345) for x in n]


def plain_interactions(rows, labels):
    texts = {}
    for r in rows:
        if r.doc_id is not None:
            texts[r.text or ""] = min(r.doc_id, texts.get(r.text or "", r.doc_id))
    failed = []
    for r in rows:
        text = r.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
            "E": r.doc_id is not None and r.doc_id > texts[text],
        }
        failed.append((r.lang or "", fails, labels.get(r.doc_id, (0, 0))))
    out = {}
    for part in {p for p, *_ in failed}:
        mine, credit = [x[1:] for x in failed if x[0] == part], Counter()
        for order in permutations("ABCDE"):
            left = mine
            for k, f in enumerate(order):
                gone = [x for x in left if x[0][f]]
                left = [x for x in left if not x[0][f]]
                fail = [x for x in mine if x[0][f]]
                credit[f] += len(gone)
                only = sum(sum(x[0].values()) == 1 for x in fail)
                lost = (sum(x[1][j] == 1 for x in gone) for j in (0, 1))
                out[part, "".join(order), k + 1] = [len(left), len(gone), len(fail) - len(gone), only, *lost]
        for (p, order, step), values in out.items():
            if p == part:
                values.append(credit[order[step - 1]])
    return out


def test_interactions_equal_filters_applied_one_by_one(spark, documents):
    marks = {k: (k % 2, k % 3 == 0) for k in range(0, 110, 2)} | {3: (1, None), 101: (1, 1)}
    labels = spark.createDataFrame([(k, q, None if t is None else int(t)) for k, (q, t) in marks.items()], "doc_id long, quality int, toxic int")
    found = {tuple(r)[:3]: list(r)[3:] for r in filter_audit.interactions(documents, labels).collect()}
    assert found == plain_interactions(documents.collect(), marks)


def test_a_long_text_is_split_at_white_space(monkeypatch):
    text = b"one two\tthree\xc3\xa9 four  five " * 50
    monkeypatch.setattr(filter_audit, "PART", 7)
    monkeypatch.setattr(divergence, "PART", 7)
    assert [w for p in filter_audit.parts_of(text) for w in p.split()] == text.split()
    assert [t for p in divergence.terms_of(text) for t in p] == text.split()


def judge(spark, urls, rules=url_filters.RULES):
    rows = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    return {r.page_id: r for r in url_filters.judged(rows, rules).collect()}


def test_the_longest_fitting_rule_decides(spark):
    cases = {
        "http://a.com/x": ("a.com", "/x", "com/", "allow"),
        "http://example.com/en/1": ("example.com", "/en/1", "example.com/en/", "block"),
        "HTTP://M.Example.com/en/?q#z": ("m.example.com", "/en/", "example.com/en/", "block"),
        "http://www.example.com/en/1": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        "http://notexample.com/en/1": ("notexample.com", "/en/1", "com/", "allow"),
        "http://a.net/es/": ("a.net", "/es/", "net/es/", "block"),
        "http://a.net/es": ("a.net", "/es", None, "allow"),
        "http://com": ("com", "", None, "allow"),
        "http://a.net?u=b://c/es/": ("a.net", "", None, "allow"),
        "x\ny://a.net/fr/\nz": ("a.net", "/fr/\nz", "net/fr/", "block"),
        "a.net/fr/": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow"),
        "http://" + "b" * 100_000 + ".net/fr/" + "c/" * 50_000: ("b" * 100_000 + ".net", "/fr/" + "c/" * 50_000, "net/fr/", "block"),
    }
    found = judge(spark, cases)
    for k, want in enumerate(cases.values()):
        assert (found[k].host, found[k].path, found[k]["rule"], found[k].verdict) == want


def test_templates_of_blocked_pages_are_rejected(spark):
    rules = {f"shop.org/offer/{k}": "block" for k in (1, 2, 3, 4)} | {"shop.org/help/": "allow"}
    urls = [f"http://shop.org/{kind}/{k}.html" for kind in ("offer", "help", "news") for k in range(100, 600)]
    urls += ["http://other.org/offer/1.html", "http://shop.org/offer/special"]
    found = judge(spark, urls, rules)
    of = lambda kind: {found[k].verdict for k, u in enumerate(urls) if u.startswith(f"http://shop.org/{kind}/") and u.endswith("html")}
    assert (of("offer"), of("help"), of("news")) == ({"block"}, {"allow"}, {"allow"})
    assert found[0].template == "/offer/#.html" and found[len(urls) - 2].verdict == found[len(urls) - 1].verdict == "allow"
    assert sum(r["rule"] is None and r.verdict == "block" for r in found.values()) == 100  # 500 to 599: no rule fits
