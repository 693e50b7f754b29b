"""What both byte-pair operators read from a ``tokenizers`` file: symbols, ranked merges, and the pieces of a text."""

from __future__ import annotations

import json
import re
from functools import lru_cache

import numpy as np
import regex
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

#: The pieces of byte-level vocabularies: word endings, then letters, digits or signs with one space before them, then white space.
PIECES = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: From here on, Unicode versions differ in what they call a letter, so such texts are cut by the tokenizer library itself.
DISPUTED = re.compile("[\u0558-\U0010ffff]")


class BytePairs:
    """A byte-level BPE vocabulary.

    ``merges`` maps a pair of ids to the rank of its merge, ``joined`` a rank to
    the id that the merge makes, and ``symbols`` a byte to its id.
    """

    def __init__(self, spec: str) -> None:
        told = json.loads(spec)
        vocab = told["model"]["vocab"]
        merges = told["model"]["merges"]
        self.merges = {(vocab[left], vocab[right]): rank for rank, (left, right) in enumerate(merges)}
        self.joined = [vocab[left + right] for left, right in merges]
        written = byte_symbols()
        self.symbols = np.array([vocab[symbol] for symbol in written], dtype=np.int64)
        self.added = {token["content"]: token["id"] for token in told["added_tokens"]}
        byte_of = {symbol: byte for byte, symbol in enumerate(written)}
        self.spelled = {number: bytes(byte_of[c] for c in token) for token, number in vocab.items()}
        self.spelled |= {number: token.encode() for token, number in self.added.items()}
        self._added = re.compile("(" + "|".join(map(re.escape, sorted(self.added, key=len, reverse=True))) + ")")
        self._library = Tokenizer.from_str(spec).pre_tokenizer

    def pieces(self, text: str) -> list[str]:
        """The text cut into pieces; an added token, such as an end mark, is a piece of its own."""
        if any(token in text for token in self.added):
            parts = self._added.split(text)
            return [piece for part in parts for piece in ([part] if part in self.added else self._cut(part))]
        return self._cut(text)

    def _cut(self, text: str) -> list[str]:
        if DISPUTED.search(text):
            return [text[start:end] for _, (start, end) in self._library.pre_tokenize_str(text)]
        return PIECES.findall(text)


def byte_symbols() -> list[str]:
    """The character that byte-level vocabularies write for each byte.

    Printable bytes stand for themselves; the others take the characters from
    U+0100 on, in order.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(byte if byte in printable else next(others)) for byte in range(256)]


@lru_cache(maxsize=2)
def byte_pairs(spec: str) -> BytePairs:
    """The vocabulary of a file's content, built once per Python worker."""
    return BytePairs(spec)


def shared_spec(spark: SparkSession, path: str) -> Broadcast:
    """The tokenizer file's content (a few megabytes), read once and sent to every worker."""
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())
