"""Byte-pair encoding and decoding of whole texts with a pair occurrence index.

``encode_texts`` cuts the texts of a batch into pieces and merges all distinct
pieces at once: an index maps every adjacent pair to all of its positions, the
ranks that occur are applied in ascending order, and each merge adds the pairs
it creates to the lists of their ranks.  One step therefore serves every piece
of the batch that holds the pair.  ``decode_ids`` turns ids back into text.
"""

from __future__ import annotations

import heapq
from array import array
from itertools import islice

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame

from ledgerline.llm.batches import id_and_text, kept_by_worker, map_texts
from ledgerline.llm.byte_pairs import BytePairs, byte_pairs, shared_spec

#: Bytes of pieces and their ids that a worker remembers before it starts afresh.
REMEMBERED = 150_000_000
#: Bytes that a remembered piece takes besides its characters, about.
PIECE_COST = 200


class PairIndexEncoder:
    """Encodes many pieces together; ids equal those of merging each piece alone."""

    def __init__(self, pairs: BytePairs) -> None:
        self.size = max(pairs.joined) + 1
        keys = np.array([left * self.size + right for left, right in pairs.merges], dtype=np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order
        self.left, self.right = np.array(list(pairs.merges), dtype=np.int64).T
        self.joined = np.array(pairs.joined, dtype=np.int64)
        self.symbols = pairs.symbols

    def encode(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces, one after the other, and how many each piece has."""
        spelled = [piece.encode() for piece in pieces]
        lengths = np.fromiter(map(len, spelled), dtype=np.int64, count=len(pieces))
        symbol = self.symbols[np.frombuffer(b"".join(spelled), dtype=np.uint8)]
        n = len(symbol)
        after, before = np.arange(1, n + 1), np.arange(-1, n - 1)
        ends = np.cumsum(lengths)[lengths > 0]
        after[ends - 1] = -1
        before[np.concatenate(([0], ends[:-1]))[: len(ends)]] = -1

        index: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def add(at: np.ndarray) -> None:
            """Put the pairs that start at these positions on the lists of their ranks."""
            key = symbol[at] * self.size + symbol[after[at]]
            found = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            known = self.keys[found] == key
            if not known.any():
                return
            at, rank = at[known], self.ranks[found[known]]
            order = np.argsort(rank, kind="stable")
            at, rank = at[order], rank[order]
            starts = np.flatnonzero(np.diff(rank, prepend=-1))
            for start, end in zip(starts.tolist(), [*starts[1:].tolist(), len(rank)], strict=True):
                positions = index.get(one := int(rank[start]))
                if positions is None:
                    index[one] = positions = []
                    heapq.heappush(active, one)
                positions.append(at[start:end])

        add(np.flatnonzero(after >= 0))
        while active:
            rank = heapq.heappop(active)
            at = np.sort(np.concatenate(index.pop(rank)))
            # A position may be listed twice, or have changed since; symbol -1 marks one that was merged away.
            at = at[(np.diff(at, prepend=-1) > 0) & (symbol[at] == self.left[rank]) & (after[at] >= 0)]
            at = at[symbol[after[at]] == self.right[rank]]
            if self.left[rank] == self.right[rank] and len(at) > 1:
                # In a run of one symbol, pairs overlap; the library takes every second one from the left.
                new_run = np.concatenate(([True], after[at[:-1]] != at[1:]))
                places = np.arange(len(at))
                at = at[(places - np.maximum.accumulate(np.where(new_run, places, 0))) % 2 == 0]
            if not len(at):
                continue
            gone = after[at]
            symbol[at], symbol[gone] = self.joined[rank], -1
            after[at] = after[gone]
            followed = at[after[at] >= 0]
            before[after[followed]] = followed
            preceded = before[at]
            add(np.concatenate((preceded[preceded >= 0], followed)))

        alive = symbol >= 0
        counts = np.zeros(len(pieces), dtype=np.int64)
        if n:
            counts[lengths > 0] = np.add.reduceat(alive, ends - lengths[lengths > 0])
        return symbol[alive], counts


class Numbers(dict):
    """Numbers pieces in the order they are met."""

    def __missing__(self, piece: str) -> int:
        self[piece] = number = len(self)
        return number


class TextEncoder:
    """Ids of whole texts; distinct pieces are encoded once."""

    def __init__(self, pairs: BytePairs) -> None:
        self.pairs, self.encoder = pairs, PairIndexEncoder(pairs)
        self.forget()

    def forget(self) -> None:
        self.numbers = Numbers({token: place for place, token in enumerate(self.pairs.added)})
        self.ids_of = [np.uint32(number).tobytes() for number in self.pairs.added.values()]
        self.held = 0

    def learn(self, pieces: list[str]) -> None:
        ids, counts = self.encoder.encode(pieces)
        ends = [0, *(4 * np.cumsum(counts)).tolist()]
        packed = ids.astype("<u4").tobytes()
        self.ids_of += (packed[a:b] for a, b in zip(ends, ends[1:], strict=False))
        self.held += sum(map(len, pieces)) + PIECE_COST * len(pieces)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        if self.held > REMEMBERED:
            self.forget()
        # Texts wait as numbers of their pieces, which take far less room than the pieces themselves.
        cut = [array("I", map(self.numbers.__getitem__, self.pairs.pieces(text))) for text in texts]
        if new := list(islice(self.numbers, len(self.ids_of), None)):
            self.learn(new)
        return [b"".join(map(self.ids_of.__getitem__, pieces)) for pieces in cut]


def text_encoder(spec: str) -> TextEncoder:
    """One encoder per Python worker; what it has learnt serves the worker's next partitions too."""
    return kept_by_worker(("byte pairs", spec), lambda: TextEncoder(byte_pairs(spec)))


def encode_texts(
    df: DataFrame, tokenizer_path: str, id_column: str = "doc_id", text_column: str = "text", decode: bool = False
) -> DataFrame:
    """Encode every text: ``id``, ``n_tokens``, ``ids`` (packed little-endian unsigned 32-bit integers).

    The ids are those of the ``tokenizers`` library without special tokens
    added, truncation or padding; an end mark inside a text keeps its own id.
    A null or empty text has no ids.  Every row gives one row, repeated rows and
    null ids included; other columns are not read.

    With ``decode``, the ids are also turned back into ``text``, as by
    ``decode_ids`` but in the same pass, with one copy of the vocabulary.
    """
    spec: Broadcast = shared_spec(df.sparkSession, tokenizer_path)
    id_type = df.schema[id_column].dataType.simpleString()

    def make():
        encoder = text_encoder(spec.value)

        def apply(rows: dict[str, list]) -> dict[str, list]:
            ids = encoder.encode(rows["text"])
            told = {"id": rows["id"], "n_tokens": [len(one) // 4 for one in ids], "ids": ids}
            return told | {"text": [decoded(one, encoder.pairs) for one in ids]} if decode else told

        return apply

    schema = f"id {id_type}, n_tokens long, ids binary" + ", text string" * decode
    return map_texts(id_and_text(df, id_column, text_column), make, schema, "text")


def decoded(ids: bytes | None, pairs: BytePairs) -> str:
    """The text of packed ids."""
    return b"".join(map(pairs.spelled.__getitem__, np.frombuffer(ids or b"", dtype="<u4").tolist())).decode("utf-8", "replace")


def decode_ids(df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Turn the rows of ``encode_texts`` back into text: ``id``, ``n_tokens``, ``ids``, ``text``.

    Special tokens are kept.  Bytes that form no character, as after cutting ids
    apart, become the replacement character.  Null ids give an empty text.
    """
    spec: Broadcast = shared_spec(df.sparkSession, tokenizer_path)
    id_type = df.schema["id"].dataType.simpleString()

    def make():
        pairs = byte_pairs(spec.value)

        def apply(rows: dict[str, list]) -> dict[str, list]:
            texts = [decoded(ids, pairs) for ids in rows["ids"]]
            return {"id": rows["id"], "n_tokens": rows["n_tokens"], "ids": rows["ids"], "text": texts}

        return apply

    return map_texts(df.select("id", "n_tokens", "ids"), make, f"id {id_type}, n_tokens long, ids binary, text string", "ids")

