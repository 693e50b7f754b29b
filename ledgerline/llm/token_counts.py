"""Exact token counts of whole texts without producing ids.

Byte-pair merging of a piece keeps its symbols in a linked list and its adjacent
pairs in a heap; the pair of lowest rank is merged again and again.  The count
is the number of symbols at the start less the number of merges.
"""

from __future__ import annotations

from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import pairwise

from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.batches import id_and_text, map_texts
from ledgerline.llm.byte_pairs import BytePairs, byte_pairs, shared_spec

#: Distinct pieces whose counts a worker remembers before it starts afresh.
REMEMBERED = 1_000_000


def count_after_merging(symbols: list[int], merges: dict[tuple[int, int], int], joined: list[int]) -> int:
    """How many symbols of a piece remain once no adjacent pair can be merged."""
    size = len(symbols)
    heap = [(merges[pair], place) for place, pair in enumerate(pairwise(symbols)) if pair in merges]
    heapify(heap)
    after, before = list(range(1, size + 1)), list(range(-1, size - 1))
    merged = 0
    while heap:
        rank, place = heappop(heap)
        # A pair may have changed since it was pushed; -1 marks a symbol that was merged away.
        if (gone := after[place]) == size or merges.get((symbols[place], symbols[gone])) != rank:
            continue
        merged += 1
        symbols[place], symbols[gone] = new, _ = joined[rank], -1
        after[place] = following = after[gone]
        if following < size:
            before[following] = place
            if (next_rank := merges.get((new, symbols[following]))) is not None:
                heappush(heap, (next_rank, place))
        if (preceding := before[place]) >= 0 and (next_rank := merges.get((symbols[preceding], new))) is not None:
            heappush(heap, (next_rank, preceding))
    return size - merged


class PieceCounts(dict):
    """Tokens of each piece, counted when first asked for."""

    def __init__(self, pairs: BytePairs) -> None:
        super().__init__(dict.fromkeys(pairs.added, 1))
        self.pairs, self.symbols = pairs, pairs.symbols.tolist()

    def __missing__(self, piece: str) -> int:
        symbols = [self.symbols[byte] for byte in piece.encode()]
        self[piece] = count = count_after_merging(symbols, self.pairs.merges, self.pairs.joined)
        return count

    def total(self, text: str) -> int:
        if len(self) > REMEMBERED:
            self.clear()
            self.update(dict.fromkeys(self.pairs.added, 1))
        return sum(map(self.__getitem__, self.pairs.pieces(text)))


@lru_cache(maxsize=1)
def piece_counts(spec: str) -> PieceCounts:
    """One table of counts per Python worker, kept for the worker's next partitions."""
    return PieceCounts(byte_pairs(spec))


def count_tokens(df: DataFrame, tokenizer_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Count the tokens of every text: ``id``, ``n_bytes`` (UTF-8), ``n_tokens``.

    Counts equal those of the ``tokenizers`` library without special tokens
    added or truncation; an end mark inside a text counts as one token.  A null
    or empty text has none.  Every row gives one row, repeated rows and null ids
    included; other columns are not read.
    """
    spec: Broadcast = shared_spec(df.sparkSession, tokenizer_path)
    id_type = df.schema[id_column].dataType.simpleString()

    def make():
        counts = piece_counts(spec.value)

        def apply(rows: dict[str, list]) -> dict[str, list]:
            return {"id": rows["id"], "n_bytes": rows["n_bytes"], "n_tokens": [counts.total(text) for text in rows["text"]]}

        return apply

    texts = id_and_text(df, id_column, text_column).withColumn("n_bytes", F.octet_length("text").cast("long"))
    return map_texts(texts, make, f"id {id_type}, n_bytes long, n_tokens long", "text")
