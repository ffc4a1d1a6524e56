"""Quality counts, secrets, licences, archives and page texts."""

import json
import random
import re
import time
from itertools import combinations

import numpy as np
import pytest
from pyarrow import fs

from regimekit.llm import batches, licenses, quality, secrets, text_stats, warc, wrappers
from regimekit.sources.tables import shared_work_dir

DOCUMENTS = "doc_id long, text string, lang string, source string"


def test_counts_of_a_text():
    text = "Same line here\nSame line here\n \n# a & b\nÉté  now"
    found = dict(zip(text_stats.COUNTS, text_stats.counts(text.encode()), strict=True))
    assert found == {
        "n_words": 12, "word_chars": 34, "n_symbols": 2, "n_dup_lines": 1, "n_repeat_words": 6,
        "n_upper": 2, "n_marks": 2, "n_lines": 4,
    }
    assert text_stats.counts(None) == text_stats.counts(b" \n ") == (0,) * len(text_stats.COUNTS)


def test_outliers_are_rejected_within_their_source(spark):
    rng = random.Random(3)
    plain = lambda n, length: " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, length))) for _ in range(n))
    rows = [(i, plain(80 + i % 50, 9), "en", "a") for i in range(300)]
    rows += [(1000 + i, plain(90, 9).replace(" ", "### "), "en", "a") for i in range(20)]
    rows += [(2000, None, None, None), (2001, "", "en", "a"), (2002, "few words", "en", "b")]
    found = {r.doc.doc_id: r for r in quality.judged(spark.createDataFrame(rows, DOCUMENTS)).collect()}
    assert len(found) == len(rows)
    assert all(found[i].kept for i in range(300))
    assert not any(found[i].kept for i in found if i >= 1000)
    assert found[2000].base_failed and not found[1000].base_failed


def test_small_sources_of_another_kind_are_kept(spark):
    rng = random.Random(4)
    plain = lambda n: " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 9))) for _ in range(n))
    rows = [(i, plain(80 + i % 50), "en", "a") for i in range(300)]
    rows += [(1000 + i, plain(90 + i).upper(), "en", "b") for i in range(30)]
    rows += [(2000, plain(90).upper(), "en", "a"), (2001, plain(90).replace(" ", "### "), "en", "b")]
    found = {r.doc.doc_id: r.kept for r in quality.judged(spark.createDataFrame(rows, DOCUMENTS)).collect()}
    assert all(found[i] for i in found if i < 2000)
    assert not found[2000] and not found[2001]


@pytest.mark.parametrize("count", [1, 2, 3, 4, 5, 20])
def test_few_documents_of_another_kind_are_kept(spark, count):
    rng = random.Random(count)
    plain = lambda n: " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 9))) for _ in range(n))
    rows = [(i, plain(80 + i % 50), "en", f"s{i % 5}") for i in range(300)] + [(1000 + i, plain(90 + i).upper(), "en", "b") for i in range(count)]
    once = plain(11)
    rows += [(2000, " ".join([plain(5), once, plain(6), once, plain(6), once, plain(6), once, plain(24)]), "en", "s1")]
    found = {r.doc.doc_id: r for r in quality.judged(spark.createDataFrame(rows, DOCUMENTS)).collect()}
    assert all(r.kept for i, r in found.items() if i < 2000)
    assert not found[2000].kept and not found[2000].base_failed  # nearly half of its words are one sentence


def test_estimates_have_the_smallest_determinant(spark):
    rng = np.random.default_rng(8)
    for shift in (0.0, 1.0):
        x = rng.normal(size=(12, quality.SIZE)) * 0.2
        x[:3] += shift
        rows = spark.createDataFrame([("g", k % 32, v.tolist()) for k, v in enumerate(x)], "fit string, place long, x array<double>")
        found = quality.estimates(rows).first()

        def size(some):
            return np.linalg.slogdet(quality.WIDEN * np.cov(x[list(some)].T, bias=True) + np.diag(quality.LEAST**2))[1]

        every = sorted(combinations(range(12), 9), key=size)
        chosen = next(k for k, some in enumerate(every) if np.allclose(x[list(some)].mean(axis=0), found.centre))
        assert chosen == 0 if shift else chosen < len(every) / 20  # without outliers, many subsets are about as good


def test_every_match_holds_the_trigrams_of_its_rule():
    # Made-up credentials, for the test only.
    made_up = {
        "assign": "API_KEY = 'abcdef123'", "access": "AKIA" + "Q7" * 8, "hex": "0af1" * 6,
        "private_key": "-----BEGIN RSA PRIVATE KEY-----", "code_host": "ghp_" + "a1" * 18, "chat": "xoxb-" + "12" * 6,
        "web_token": ".".join(["eyJ" + "x" * 9] * 3), "payment": "sk_live_" + "Zz" * 10, "cloud_key": "AIza" + "b" * 35,
    }
    assert set(made_up) == {rule.kind for rule in secrets.RULES}
    texts = [f"é before {value} after" for value in made_up.values()]
    for kind, spans, text in zip(made_up, secrets.find([t.encode() for t in texts]), texts, strict=True):
        assert made_up[kind] in [text[s["start"] : s["end"]] for s in spans if s["kind"] == kind] or kind == "assign"
        assert kind in {s["kind"] for s in spans}


def test_redaction_leaves_the_rest_of_the_text(spark):
    # Made-up password, for the test only.
    rows = [(1, "ä password=hunter22x ok", "en", "a"), (2, None, "en", "a"), (3, "token=ab", "en", "a")]
    table = secrets.with_secrets(spark.createDataFrame(rows, DOCUMENTS), ["doc_id"], redact=True)
    assert {r.doc.doc_id: r.text for r in table.collect()} == {1: "ä [SECRET] ok", 2: None, 3: "token=ab"}


def test_redaction_removes_private_keys_whole():
    # Made-up keys, for the test only.
    rng = random.Random(7)
    lines = ["".join(rng.choices("ABCDEFGHabcdefgh01234567+/", k=k)) for k in (64, 64, 64, 21, 10)]
    lines[-1] += "=="
    first, last = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    headers = ["Proc-Type: 4,ENCRYPTED", "DEK-Info: AES-128-CBC,0123456789ABCDEF", ""]
    for body in (lines, headers + lines, lines[:1], lines[:3] + ["short"]):
        for end in ([last], []):
            for around in ("{}\n", "  {}\r\n", "{}\\n", '"{}\\n" +\n', "# {}\n", "-{}\n"):
                text = "Before it. " + "".join(around.format(line) for line in [first, *body, *end]) + "\nThe text after it."
                clean = secrets.redacted(text.encode(), secrets.find([text.encode()])[0]).decode()
                assert clean.startswith("Before it. ") and clean.endswith("The text after it."), (clean, around)
                assert not any(line in clean for line in body if line), (clean, around)
    for text in (f"{first} is how a key starts", f"{first}\n\nA key starts so."):
        assert secrets.redacted(text.encode(), secrets.find([text.encode()])[0]).decode() == text.replace(first, "[SECRET]")


def test_the_search_for_private_keys_takes_linear_time():
    # Made-up texts that start like a key, for the test only.
    first = "-----BEGIN RSA PRIVATE KEY-----"
    for filler in ("\\n", "\\\\n", '"', "+", "\\", "\n", "-", "A-", "Ab-c:\n", "\\n" + "A" * 20, "A\n", "=\n", first):
        text = (first + filler * 100_000 + "x").encode()
        began = time.process_time()
        assert secrets.find([text])[0][0]["start"] == 0
        assert time.process_time() - began < 2, filler


def test_base_spans_equal_a_plain_search():
    # Made-up credentials among random text, for the test only.
    rng = random.Random(12)
    parts = ["password", "API_key", "apikey", "token", "Secret", "=", ":", '"', "'", " ", "\n", "abc123", "x/+_.-=9", "AKIA", "A1B2" * 4, "0f" * 12, "é", "AKIA" * 6]
    texts = ["".join(rng.choices(parts, k=rng.randrange(60))) for _ in range(400)] + ["a" * 3_000_000 + " token=" + "b" * 3_000_000]
    plain = [
        ("assign", r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20), ("hex", "[0-9a-f]+", 0, 24),
    ]
    for text, spans in zip(texts, secrets.find([t.encode() for t in texts], secrets.BASE_RULES), strict=True):
        want = [(m.start(), k, m.end(), kind) for k, (kind, p, g, n) in enumerate(plain) for m in re.finditer(p, text) if len(m[g]) >= n]
        assert [(s["start"], s["end"], s["kind"]) for s in spans] == [(a, b, kind) for a, _, b, kind in sorted(want)]


def test_repeated_fragments_make_no_licence(spark):
    changed = licenses.NOTICES["bsd"].replace("binary", "object").replace("following", "given")
    texts = ["the terms of the mozilla public " * 6, changed, licenses.NOTICES["public-domain"] + " " + licenses.NOTICES["gpl"], "word " * 400_000 + "mit license"]
    found = {r.doc_id: r for r in licenses.scanned(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert [found[i].labels for i in range(4)] == ["", "bsd", "gpl,public-domain", "mit"]
    assert found[0].score == 0 and found[1].score < 1 == found[2].score and found[3].first_word == 400_000


def test_object_stores_have_arrow_s_names_for_them():
    assert batches.arrow_uri("s3a://bucket/a b") == batches.arrow_uri("s3n://bucket/a b") == "s3://bucket/a b"
    assert batches.arrow_uri("file:/x/s3a://y") == "file:/x/s3a://y"


def test_licence_phrases_match_a_plain_search(spark):
    mit = licenses.NOTICES["mit"].split()
    texts = [
        "MIT License. mit-license, the MIT  LICENSE", "gnu general public gnu general public license", "cc by-nc", "",
        None, "license mit", " ".join([*mit[:20], "new", *mit[21:]]), "émit license cc byé",
    ]
    found = {r.doc_id: r for r in licenses.scanned(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
        places = [k for phrase in licenses.BASE_PHRASES for k in range(len(words)) if words[k : k + len(phrase.split())] == phrase.split()]
        r = found[i]
        assert (r.n_words, r.n_base) == (len(words), len(places)), text
        assert (r.first_word, r.last_word) == ((min(places), max(places)) if places else (None, None))
        assert 0 <= r.score <= 1
    assert found[6].labels == "mit" and found[2].labels == "cc-by,cc-by-nc"


def test_archives_return_every_page(spark):
    pages = [(1, "http://a/1", "<p>same</p>"), (2, "http://a/2", "<p>same</p>"), (3, None, None), (4, "u\r\nx", ""), (5, "v", "\r\n\r\né")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(2)
    index = warc.write(table, shared_work_dir(spark, "test"), date="2024-01-01T00:00:00Z")
    found = {r.page_id: r for r in warc.read(index).collect()}
    assert [(found[i].record_type, found[i].refers_to) for i in (1, 2, 3, 4)] == [("revisit", 2), ("response", None), ("revisit", 4), ("response", None)]
    assert found[1].payload_digest == found[2].payload_digest and found[1].payload_bytes == 11
    assert bytes(found[5].payload).decode() == "\r\n\r\né"
    place = index.where("page_id = 5").first()
    store, name = fs.FileSystem.from_uri(place.file)
    frame = warc.Reader(store.open_input_file(name)).frame(place.frame)
    assert warc.parse(frame, place.offset)[0]["WARC-Record-ID"] == "<urn:page:5>"


PAGE = """<html><head><title>t</title><script>"</p>"</script></head><body class="with-sidebar"><header><h1>Site</h1></header>
<nav><a href="/">Home</a></nav><div class="cookie-notice">We use cookies</div><main><h1>Title {0}</h1><p>First &amp; <i>fi</i>ne {0}
<p>Second<br>line</p><aside>More</aside><ul><li>a</li><li>b</ul><div id="comments"><p>Nice!</p></div></main><footer>&copy;</footer></body></html>"""


def test_article_text_without_the_parts_around_it(spark):
    pages = [(i, f"https://host/{i}", PAGE.format(i)) for i in range(8)] + [(90, None, None), (91, "https://host/x", "plain <b>text")]
    table = wrappers.main_text(spark.createDataFrame(pages, "page_id long, url string, html string"))
    found = {r.page_id: r.text for r in table.collect()}
    assert found[3] == "Title 3\nFirst & fine 3\nSecond line\na\nb"
    assert found[90] == "" and found[91] == "plain text"


def test_text_beside_menus_is_kept():
    menu = "".join(f'<li><a href="/{k}">Section number {k}</a></li>' for k in range(9))
    for page in (
        "<div><ul>{menu}</ul><h1>Title {i}</h1><p>Short text {i}</p></div>",
        "<div><ul>{menu}</ul></div><div><h1>Title {i}</h1><p>Short text {i}</p></div><div><ul>{menu}</ul></div>",
        "<div>{links}<div><h1>Title {i}</h1>Short text {i}</div></div><div>{links}</div>",
    ):
        pages = [wrappers.parse(page.format(menu=menu, links="<ul>" + menu + "</ul>", i=i)) for i in range(8)]
        wrapper = wrappers.Wrapper("body")
        for element in pages:
            wrapper.learn(element)
            wrapper.count(element)
        assert wrappers.blocks(pages[3], wrapper) == ["Title 3", "Short text 3"]


TEXT = "<h1>Title {i}</h1><p>Much text about subject {i}, with a good many words in it, as articles have.</p>"
COMMENT = '<article class="comment-body"><p>Reader {i} says that this is a fine text, at some length.</p></article>'
TEASER = '<article><a href="/{i}">More {i}</a></article>'
NOTICE = "<div>We use cookies to make this site work.</div>"


@pytest.mark.parametrize("page, more", [
    ('<svg class="logo" viewBox="0 0 1 1"/><article>{text}</article>', []),
    ("<svg><article>{text}</article>", []),
    ("<article>{text}</article>{comment}<ol id=comments><li><article><p>First {i}!</p></article></ol>", []),
    ("<main><article>{text}</article>{teaser}{teaser}</main>", []),
    ('<article>{text}<section class="notice"><p>Notice periods differ in case {i}.</p></section></article>', ["Notice periods differ in case 3."]),
    ('<form id="page"><div class="search-result">{text}</div></form>', []),
    ("{notice}<div>{text}</div><div>&copy; 2024 The site</div>", []),
    ("<div>" * 300 + "{text}<nav><a href=/>Home</a></nav>", []),
    ('<article>{text}<p class="alert">Sign up for our letter.</p></article>', []),
])
def test_the_article_is_found_in_all_kinds_of_pages(page, more):
    fill = lambda i: page.format(text=TEXT, comment=COMMENT, teaser=TEASER, notice=NOTICE, i=i).format(i=i)
    pages, wrapper = [wrappers.parse(fill(i)) for i in range(6)], wrappers.Wrapper("body")
    for element in pages:
        wrapper.learn(element)
        wrapper.count(element)
    wrapper = wrappers.Wrapper.load(json.loads(json.dumps(wrapper.dump())))
    text = "Much text about subject 3, with a good many words in it, as articles have."
    assert wrappers.blocks(pages[3], wrapper) == ["Title 3", text, *more]


def test_alignment_finds_optional_and_repeated_groups():
    wrapper = wrappers.Wrapper("body")
    for page in ("<h1>A</h1><p>x<p>y", "<h1>B</h1><h2>s</h2><p>z"):
        wrapper.learn(wrappers.parse(page))
    assert wrapper.expression() == "<body><h1>#</> (<h2>s</>)? (<p>#</>)+</>"
