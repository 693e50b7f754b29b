"""Token-id files: whole texts as Simple-8b words, in ascending order of document id.

A file is a Parquet table whose rows each hold the ids of a run of whole
documents (``words``, ``block_starts``) beside the documents' ids and lengths,
so any engine's committed, restartable Parquet writer stores it on any file
system, and a reader finds a document without decoding its neighbours.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from string import punctuation

import numpy as np
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerline.llm import simple8b
from ledgerline.llm.batches import id_and_text, map_texts
from ledgerline.llm.byte_pairs import shared_spec
from ledgerline.session import materialize

#: Distinct words whose ids a worker remembers before it starts afresh.
REMEMBERED = 1_000_000
#: A row of a file closes once it holds so many ids.
ROW_IDS = 100_000
WORDS_PER_LINE = 500


def _latin(word: str) -> bool:
    """Whether a word has letters only, and none beyond those of western European languages."""
    return word.isalpha() and (word.isascii() or max(word) < "\u0100")


class WordIds(dict):
    """Packed ids of each text.

    A tokenizer that drops white space gives a text the ids of its words in
    turn, so each distinct word is encoded once; any other encodes whole texts.
    """

    def __init__(self, spec: str) -> None:
        super().__init__()
        # A task has one core; threads of the library would take those of other tasks.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.by_word = not self._packed([" \n "])[0]
        # Signs that are never part of the piece before them.
        cut = self.tokenizer.pre_tokenizer
        self.signs = "".join(sign for sign in punctuation if cut and len(cut.pre_tokenize_str("a" + sign)) > 1)
        # Tokens that end a word, where the vocabulary marks them.
        suffix = json.loads(spec)["model"].get("end_of_word_suffix")
        self.ends = np.zeros(self.tokenizer.get_vocab_size(), dtype=bool)
        self.ends[[number for token, number in self.tokenizer.get_vocab().items() if suffix and token.endswith(suffix)]] = True

    def _packed(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(one.ids, dtype="<u4").tobytes() for one in found]

    def _learn(self, words: set[str]) -> None:
        """Add the ids of new words; signs that end a word are pieces of their own, so the word before them serves again."""
        ended = {word: stem for word in words if (stem := word.rstrip(self.signs)) != word and _latin(stem)}
        parts = set(ended.values()).union(word[len(stem) :] for word, stem in ended.items())
        plain = list(((words - ended.keys()) | parts).difference(self))
        if self.ends.any():
            letters = list(filter(_latin, plain))
            self.update(self._lines(letters))
            plain = [word for word in plain if word not in self]
        self.update(zip(plain, self._packed(plain), strict=True))
        self.update((word, self[stem] + self[word[len(stem) :]]) for word, stem in ended.items())

    def _lines(self, words: list[str]) -> Iterator[tuple[str, bytes]]:
        """Ids of words of Latin letters, encoded many to a line, which the library does faster than one by one."""
        for start in range(0, len(words), WORDS_PER_LINE):
            line = words[start : start + WORDS_PER_LINE]
            ids = np.frombuffer(self._packed([" ".join(line)])[0], dtype="<u4")
            cuts = [0, *(4 * np.flatnonzero(self.ends[ids]) + 4).tolist()]
            packed = ids.tobytes()
            yield from zip(line, (packed[a:b] for a, b in zip(cuts, cuts[1:], strict=False)), strict=True)

    def encode(self, texts: list[str]) -> list[bytes]:
        if not self.by_word:
            return self._packed(texts)
        if len(self) > REMEMBERED:
            self.clear()
        split = [text.replace("\n", " ").split(" ") for text in texts]
        if new := set(chain.from_iterable(split)).difference(self):
            self._learn(new)
        return [b"".join(map(self.__getitem__, words)) for words in split]


@lru_cache(maxsize=1)
def word_ids(spec: str) -> WordIds:
    """One table of words per Python worker, kept for the worker's next partitions."""
    return WordIds(spec)


def write_id_files(
    df: DataFrame, path: str, tokenizer_path: str, end_id: int, id_column: str = "doc_id", text_column: str = "text"
) -> None:
    """Encode every text with the ``tokenizers`` library, append ``end_id``, and write the ids to ``path``.

    Documents are dealt out by ranges of their id and sorted within each range,
    so the files follow each other in ascending order; null ids come first and
    rows that repeat an id stay side by side.  A null or empty text has only its
    end id.  Fails if ``path`` exists.
    """
    spec: Broadcast = shared_spec(df.sparkSession, tokenizer_path)
    id_type = df.schema[id_column].dataType.simpleString()
    end = np.uint32(end_id).tobytes()

    def make():
        encoder = word_ids(spec.value)
        part = TaskContext.get().partitionId()
        before = 0

        def apply(rows: dict[str, list]) -> dict[str, list]:
            nonlocal before
            out: dict[str, list] = {name: [] for name in ("part", "start", "doc_ids", "lengths", "words", "block_starts")}
            packed = [ids + end for ids in encoder.encode(rows["text"])]
            first = held = 0
            for row, ids in enumerate(packed, 1):
                held += len(ids) // 4
                if held >= ROW_IDS or row == len(packed):
                    ids = np.frombuffer(b"".join(packed[first:row]), dtype="<u4").astype(np.uint64)
                    words, block_starts = simple8b.pack(ids)
                    out["part"].append(part)
                    out["start"].append(before)
                    out["doc_ids"].append(rows["id"][first:row])
                    out["lengths"].append([len(one) // 4 for one in packed[first:row]])
                    out["words"].append(words.astype("<u8").tobytes())
                    out["block_starts"].append(block_starts.tolist())
                    before, first, held = before + held, row, 0
            return out

        return apply

    ordered = id_and_text(df, id_column, text_column).repartitionByRange("id").sortWithinPartitions("id")
    schema = f"part int, start long, doc_ids array<{id_type}>, lengths array<long>, words binary, block_starts array<long>"
    map_texts(ordered, make, schema, "text").write.parquet(path)


def read_id_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document of the files: ``id``, ``start`` (ids of all documents before it), ``n_tokens``, ``ids``.

    ``ids`` are packed little-endian unsigned 32-bit integers.
    """
    rows = spark.read.parquet(path)
    id_type = rows.schema["doc_ids"].dataType.elementType.simpleString()

    def make():
        def apply(rows: dict[str, list]) -> dict[str, list]:
            out: dict[str, list] = {name: [] for name in ("part", "id", "start", "n_tokens", "ids")}
            for part, start, doc_ids, lengths, words in zip(
                *(rows[name] for name in ("part", "start", "doc_ids", "lengths", "words")), strict=True
            ):
                packed = simple8b.unpack(np.frombuffer(words, dtype="<u8"), sum(lengths)).astype("<u4").tobytes()
                ends = np.cumsum(lengths)
                out["part"] += [part] * len(lengths)
                out["id"] += doc_ids
                out["start"] += (start + ends - lengths).tolist()
                out["n_tokens"] += lengths
                out["ids"] += [packed[4 * (end - length) : 4 * end] for end, length in zip(ends.tolist(), lengths, strict=True)]
            return out

        return apply

    documents = map_texts(
        rows.select("part", "start", "doc_ids", "lengths", "words"),
        make,
        f"part int, id {id_type}, start long, n_tokens long, ids binary",
        "words",
    )
    # One row per file: few enough to be ordered in one place.
    totals = rows.groupBy("part").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b)).alias("total"))
    before = totals.select(
        "part", (F.sum("total").over(Window.orderBy("part")) - F.col("total")).alias("before")
    )
    # Written, so that its size is known and the ids are not shuffled to meet it.
    return documents.join(materialize(before), "part").select("id", (F.col("before") + F.col("start")).alias("start"), "n_tokens", "ids")
