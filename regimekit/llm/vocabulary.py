"""Encoders over public vocabulary files, with bounded caches, for use in tasks.

Vocabulary files are read from ``folder``, by default the folder that the
environment variable ``TOKENIZER_DIR`` names on the machine that runs the task.
"""

from __future__ import annotations

import base64
import functools
import os
import re
from array import array
from collections.abc import Callable, Iterable

WORD_FILE = "word_bpe_49k.json"
BYTE_FILE = "byte_bpe_multi_50k.tiktoken"
#: How the byte-level vocabulary's texts are split before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def path_of(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class PieceIds(dict):
    """The ids of text pieces, as little-endian 32-bit integers.

    A new piece is encoded when it is first asked for. Pieces used lately are
    kept, up to twice ``most`` of them; long ones are encoded each time.
    """

    def __init__(self, encode: Callable[[str | bytes], bytes], most: int = 250_000, longest: int = 64):
        self.encode, self.most, self.longest, self.older = encode, most, longest, {}

    def __missing__(self, piece: str | bytes) -> bytes:
        ids = self.older.get(piece)
        if ids is None:
            ids = self.encode(piece)
        if len(piece) <= self.longest:
            if len(self) >= self.most:
                self.older = dict(self)
                self.clear()
            self[piece] = ids
        return ids

    def join(self, pieces: Iterable[str | bytes]) -> bytes:
        return b"".join(map(self.__getitem__, pieces))


#: Words of ASCII characters and Latin letters with accents, and how the word
#: vocabulary splits them once they are in lower case.
COMMON_WORD = re.compile(r"[!-~À-ÖØ-öø-ÿ]+")
COMMON_PART = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^a-zß-öø-ÿ0-9]+")
#: Byte-level vocabularies write each byte as a printable character: itself where
#: it is one, else the next free character from 256 on.
_PRINTED = [*range(33, 127), *range(161, 173), *range(174, 256)]
_FREE = iter(range(256, 512))
BYTE_CHARACTERS = {b: chr(b if b in _PRINTED else next(_FREE)) for b in range(256)}


@functools.cache
def word_ids(path: str) -> PieceIds:
    """Ids of a vocabulary that drops white space, by white-space-separated word.

    No token and no normalisation rule of such a vocabulary reaches across
    white space, so the ids of a text are those of its words in a row. Common
    words skip the normalisation, which would only put them in lower case.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    model = tokenizer.model

    def encode_part(part: str) -> bytes:
        written = part if part.isascii() else part.encode().decode("latin-1").translate(BYTE_CHARACTERS)
        return array("I", [token.id for token in model.tokenize(written)]).tobytes()

    parts = PieceIds(encode_part)

    def encode(piece: bytes) -> bytes:
        word = piece.decode("utf-8", "replace")
        if COMMON_WORD.fullmatch(word):
            return parts.join(COMMON_PART.findall(word.lower()))
        return array("I", tokenizer.encode(word, add_special_tokens=False).ids).tobytes()

    return PieceIds(encode)


def encode_words(texts: list[bytes | None], path: str) -> list[bytes]:
    """The ids of each UTF-8 text; null counts as empty. The vocabulary knows no
    upper case, so words that differ in it share their ids."""
    words = word_ids(path)
    return [words.join((text or b"").lower().split()) for text in texts]


@functools.cache
def byte_vocabulary(path: str) -> tuple[PieceIds, list[bytes]]:
    """The piece ids of a rank file, and the bytes of each id."""
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    by_id = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        by_id[rank] = token
    return PieceIds(lambda piece: array("I", encoding.encode_ordinary(piece)).tobytes()), by_id
