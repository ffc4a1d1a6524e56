"""Counts over one text that quality decisions rest on."""

from __future__ import annotations

import numpy as np

from regimekit.llm import words

_BYTES = np.arange(256)
_SYMBOL = np.isin(_BYTES, np.frombuffer(b"#*$%&|<>", np.uint8))
_UPPER = (_BYTES >= 65) & (_BYTES <= 90)
_LOWER = (_BYTES >= 97) & (_BYTES <= 122)
_DIGIT = (_BYTES >= 48) & (_BYTES <= 57)
_MARK = (_BYTES > 32) & (_BYTES < 127) & ~(_UPPER | _LOWER | _DIGIT)
_CONTINUES = (_BYTES & 0xC0) == 0x80
_SPACE = np.isin(_BYTES, [0x20, *range(0x09, 0x0E)])

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_marks", "n_lines")


def repeated_words(hashes: np.ndarray) -> int:
    """Words that lie in a 3-word window found at least twice in the text."""
    if len(hashes) < 4:
        return 0
    found = words.windows(hashes, 3)
    order = np.argsort(found)
    same = found[order[1:]] == found[order[:-1]]
    if not same.any():
        return 0
    twice = np.zeros(len(found), dtype=bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    covered = np.zeros(len(hashes), dtype=bool)
    for k in range(3):
        covered[k : k + len(twice)] |= twice
    return int(covered.sum())


def counts(data: bytes | None) -> tuple[int, ...]:
    """The values named in ``COUNTS`` for a UTF-8 text; null counts as empty."""
    data = data or b""
    hashes = words.word_hashes(data)
    each = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    lines = [line for line in data.split(b"\n") if line and not line.isspace()]
    return (
        len(hashes),
        int(each[~_CONTINUES & ~_SPACE].sum()),
        int(each[_SYMBOL].sum()),
        len(lines) - len(set(lines)),
        repeated_words(hashes),
        int(each[_UPPER].sum()),
        int(each[_MARK].sum()),
        len(lines),
    )
