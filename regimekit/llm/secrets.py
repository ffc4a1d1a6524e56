"""Secret scans through a trigram inverted index.

From each rule's regular expression follows a Boolean query over trigrams that
every match must contain. Each batch of texts is indexed once for the trigrams
of all rules; the postings are combined by the queries, and only the texts left
are searched with the expression itself. A rule without mandatory trigrams is
run on every text.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product
from re import _constants as ops
from re import _parser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regimekit.llm.batches import map_batches


@dataclass(frozen=True)
class Rule:
    """A kind of secret. Matches of ``pattern`` whose ``group`` is shorter than
    ``least`` characters are dropped after the search."""

    kind: str
    pattern: str
    flags: int = re.ASCII
    group: int = 0
    least: int = 0


#: In the order in which kinds with the same start are listed.
BASE_RULES = (
    Rule(
        "assign",
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        re.ASCII | re.IGNORECASE,
        group=2,
        least=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", least=20),
    Rule("hex", r"[0-9a-f]{24,}"),
)
#: A private key from its first line to its last. Where the last line is missing,
#: the key goes on while header lines and long base64 runs follow, with line
#: breaks (also written as ``\n``), quotes and the like between them, and may end
#: in a short line. In a text that is cut off, that line may be all there is.
_BREAK = r"\\++[nr]|[\r\n]"
#: One thing between lines. Runs of backslashes and of signs are taken whole, so there is only one way to match.
_FILLER = r"(?:\\++(?:[nrt]|(?![A-Za-z0-9]))|[+/]++(?![A-Za-z0-9])|[^A-Za-z0-9+/\\])"
PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]{0,30}PRIVATE KEY-----"
    r"(?:[^-]*+(?:-(?!----)[^-]*+)*+-{5,}+END [A-Z ]{0,30}PRIVATE KEY-----"
    rf"|(?:(?:{_FILLER}|[+/]){{1,40}}+[A-Z][A-Za-z]*+-[A-Za-z-]++:[^\n\\]*+)*+"
    rf"(?:{_FILLER}{{1,40}}+[A-Za-z0-9+/]{{20,}}+={{0,2}}+)*+"
    rf"(?:(?:{_BREAK}){_FILLER}{{0,40}}+[A-Za-z0-9+/]++={{0,2}}+(?=[\"',;\x20\t]*+(?:[\\\r\n]|\Z)))?)"
)
RULES = (
    *BASE_RULES,
    Rule("private_key", PRIVATE_KEY),
    Rule("code_host", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    Rule("payment", r"[sr]k_live_[A-Za-z0-9]{20,}"),
    Rule("cloud_key", r"AIza[A-Za-z0-9_-]{35}"),
)
#: Most strings that a part of an expression may stand for to count as fixed.
MOST_STRINGS = 64
SPANS = "array<struct<kind:string,start:int,end:int>>"

# A query is a trigram, ("and", queries) or ("or", queries); an empty "and" holds for every text.
EVERY = ("and", ())


def _strings(part: tuple) -> set[bytes] | None:
    """All strings that a part of a parsed expression matches, if few."""
    op, value = part
    if op is ops.LITERAL:
        return {chr(value).lower().encode()}
    if op is ops.IN and all(o in (ops.LITERAL, ops.RANGE) for o, _ in value):
        codes = [c for o, v in value for c in ([v] if o is ops.LITERAL else range(v[0], v[1] + 1))]
        return {chr(c).lower().encode() for c in codes} if len(codes) <= 8 else None
    if op in (ops.MAX_REPEAT, ops.MIN_REPEAT) and value[1] == 1:
        return None if (found := _all(value[2])) is None else found | ({b""} if value[0] == 0 else set())
    if op is ops.SUBPATTERN:
        return _all(value[3])
    if op is ops.BRANCH:
        each = [_all(x) for x in value[1]]
        return None if None in each else set().union(*each)
    return None


def _all(parts: _parser.SubPattern) -> set[bytes] | None:
    found = {b""}
    for part in parts:
        if (more := _strings(part)) is None or len(found) * len(more) > MOST_STRINGS:
            return None
        found = {a + b for a, b in product(found, more)}
    return found


def _of_strings(found: set[bytes]) -> tuple:
    each = [("and", tuple(sorted({s[k : k + 3] for k in range(len(s) - 2)}))) for s in sorted(found)]
    return EVERY if EVERY in each else ("or", tuple(each))


def _of_parts(parts: _parser.SubPattern) -> tuple:
    needed, run = [], {b""}
    for part in parts:
        more = _strings(part)
        if more is not None and len(run) * len(more) <= MOST_STRINGS:
            run = {a + b for a, b in product(run, more)}
            continue
        needed.append(_of_strings(run))
        run = {b""} if more is None else more
        op, value = part
        if more is None and op is ops.SUBPATTERN:
            needed.append(_of_parts(value[3]))
        elif more is None and op is ops.BRANCH:
            each = tuple(_of_parts(x) for x in value[1])
            needed.append(EVERY if EVERY in each else ("or", each))
        elif more is None and op in (ops.MAX_REPEAT, ops.MIN_REPEAT) and value[0] > 0:
            needed.append(_of_parts(value[2]))
    needed.append(_of_strings(run))
    return ("and", tuple(q for q in needed if q != EVERY))


def trigram_query(pattern: str) -> tuple:
    """What every text with a match holds, in trigrams of lower-case letters."""
    return _of_parts(_parser.parse(pattern))


def _trigrams(query: tuple | bytes) -> set[bytes]:
    return {query} if isinstance(query, bytes) else set().union(*(_trigrams(q) for q in query[1]))


def _matching(query: tuple | bytes, postings: dict[bytes, np.ndarray], every: np.ndarray) -> np.ndarray:
    if isinstance(query, bytes):
        return postings[query]
    each = [_matching(q, postings, every) for q in query[1]]
    if query[0] == "and":
        return functools.reduce(np.intersect1d, each, every)
    return functools.reduce(np.union1d, each)


@functools.cache
def _prepared(rules: tuple[Rule, ...]) -> tuple[list, list[bytes], np.ndarray]:
    """Each rule's expression and query, all trigrams, and their number by code."""
    each = [(rule, re.compile(rule.pattern, rule.flags), trigram_query(rule.pattern)) for rule in rules]
    needed = sorted(set().union(*(_trigrams(q) for *_, q in each)))
    table = np.zeros(1 << 24, dtype=np.uint8 if len(needed) < 256 else np.uint16)
    for k, t in enumerate(needed):
        table[t[0] << 16 | t[1] << 8 | t[2]] = k + 1
    return each, needed, table


def _postings(texts: list[bytes], needed: list[bytes], table: np.ndarray) -> dict[bytes, np.ndarray]:
    """The numbers of the texts that hold each trigram."""
    data = np.frombuffer(b"\n".join(texts).lower() + b"\n\n\n", dtype=np.uint8).astype(np.uint32)
    found = table[data[:-2] << 16 | data[1:-1] << 8 | data[2:]]
    at = np.flatnonzero(found)
    owner = np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), at, side="right")
    pairs = np.unique(found[at].astype(np.int64) * len(texts) + owner)
    trigram, text = np.divmod(pairs, len(texts))
    ends = np.searchsorted(trigram, np.arange(1, len(needed) + 2))
    return {t: text[ends[k] : ends[k + 1]] for k, t in enumerate(needed)}


def find(texts: list[bytes], rules: tuple[Rule, ...] = RULES) -> list[list[dict]]:
    """The spans of each text, by start and then by the order of the rules.

    Of a rule's matches, taken from left to right without overlap, those that
    are too short are dropped. Positions are code points, the end exclusive.
    """
    each, needed, table = _prepared(rules)
    found: list[list] = [[] for _ in texts]
    if not texts:
        return found
    postings, every, decoded = _postings(texts, needed, table), np.arange(len(texts)), {}
    for order, (rule, pattern, query) in enumerate(each):
        for k in _matching(query, postings, every).tolist():
            if k not in decoded:
                decoded[k] = texts[k].decode("utf-8", "replace")
            for m in pattern.finditer(decoded[k]):
                if len(m[rule.group]) >= rule.least:
                    found[k].append((m.start(), order, m.end(), rule.kind))
    return [[{"kind": kind, "start": a, "end": b} for a, _, b, kind in sorted(spans)] for spans in found]


def _parts(texts: list[bytes | None], most: int = 1 << 22) -> Iterator[list[bytes]]:
    part, size = [], 0
    for text in texts:
        part.append(text or b"")
        size += len(part[-1])
        if size >= most:
            yield part
            part, size = [], 0
    yield part


def with_secrets(
    documents: DataFrame, carry: list[str], rules: tuple[Rule, ...] = RULES, redact: bool = False
) -> DataFrame:
    """(doc, secrets, text): the columns ``carry`` of each document as a struct,
    the spans found in its text, and with ``redact`` the text with each span
    (overlapping ones together) replaced by ``[SECRET]``, else null. Null texts
    have no spans and stay null."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.binary()).to_pylist()
            found = [spans for part in _parts(texts) for spans in find(part, rules)]
            clean = [redacted(t, s) if redact else None for t, s in zip(texts, found, strict=True)]
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc"), pa.array(found, kind), pa.array(clean, pa.binary()).cast(pa.string())],
                ["doc", "secrets", "text"],
            )

    rows = documents.select(F.struct(*carry).alias("doc"), F.col("text").cast("string").alias("text"))
    return map_batches(rows, run, f"doc {rows.schema['doc'].dataType.simpleString()}, secrets {SPANS}, text string")


def redacted(text: bytes | None, spans: list[dict], mark: str = "[SECRET]") -> bytes | None:
    if not spans:
        return text
    whole, out, at = text.decode("utf-8", "replace"), [], 0
    for span in spans:
        if span["start"] >= at:
            out += [whole[at : span["start"]], mark]
        at = max(at, span["end"])
    return "".join([*out, whole[at:]]).encode()


def as_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
