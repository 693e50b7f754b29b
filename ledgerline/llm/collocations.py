"""Phrases whose words occur together more often than apart, for every language of a corpus.

Texts are read once.  A worker numbers the words of a few megabytes of text and
writes them as a shard: its own list of words, and the text as numbers.  Only
words common enough to be in a phrase get numbers that hold everywhere, and each
shard fetches those of its own words, so no list of all words is ever sent to
every worker.  A shard's phrases become whole numbers, counted in quotient
filters, one for each range of numbers; the filters of a range are merged across
shards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm import quotient_filter as qf
from ledgerline.llm.batches import slices
from ledgerline.operators.keys import surrogate_keys
from ledgerline.session import materialize

PHRASE_WORDS = 3
#: A phrase needs so many occurrences.
LEAST_COUNT = 10
#: A phrase is dropped if a longer one holds it in this percentage of its occurrences, or more.
WITHIN_LONGER = 50
#: Word occurrences whose phrases are merged in one task.
RANGE_WORDS = 1_000_000
SHARD_CHARS = 4_000_000
UNKNOWN_LANGUAGE = "und"

#: Signs that end a piece of text; a full stop stands for all of them, as no word holds one.
_ENDS = bytes.maketrans(b",;:!?\n\v\f\r", b"." * 9)
_STOP = b"."


class _Numbers(dict):
    """Numbers words in the order they are met."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def _shards(texts: DataFrame) -> DataFrame:
    """``shard``, ``lang``, ``words``, ``counts`` and ``codes`` (the text as places in ``words``; the first ends a piece)."""

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in slices(batch, "text", SHARD_CHARS):
                by_language: dict[str, tuple[_Numbers, list[np.ndarray]]] = {}
                for lang, text in zip(part.column("lang").to_pylist(), part.column("text").to_pylist(), strict=True):
                    numbers, codes = by_language.setdefault(lang, (_Numbers({_STOP: 0}), []))
                    words = (text.encode().lower().translate(_ENDS).replace(_STOP, b" . ") + b" .").split()
                    codes.append(np.fromiter(map(numbers.__getitem__, words), dtype=np.uint32, count=len(words)))
                rows = []
                for lang, (numbers, parts) in by_language.items():
                    codes = np.concatenate(parts)
                    rows.append((shard, lang, [word.decode() for word in numbers], np.bincount(codes, minlength=len(numbers)), codes.tobytes()))
                    shard += 1
                yield pa.RecordBatch.from_arrays([pa.array(column, type=kind) for column, kind in zip(zip(*rows, strict=True), kinds, strict=True)], names=names)

    names = ["shard", "lang", "words", "counts", "codes"]
    kinds = [pa.int64(), pa.string(), pa.list_(pa.string()), pa.list_(pa.int64()), pa.binary()]
    return texts.mapInArrow(number, "shard long, lang string, words array<string>, counts array<long>, codes binary")


class Packing:
    """Phrases of numbered words as whole numbers of ``bits`` bits, and a ``high`` part where these are too few.

    A shorter phrase has zeros before its first word.
    """

    def __init__(self, most: int) -> None:
        self.word = max(int(most).bit_length(), 1)
        self.first = min(self.word, 63 - (PHRASE_WORDS - 1) * self.word)
        self.bits = self.first + (PHRASE_WORDS - 1) * self.word

    def pack(self, words: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        packed = words[0] & (2**self.first - 1)
        for word in words[1:]:
            packed = packed << self.word | word
        return words[0] >> self.first, packed

    def unpack(self, high: int, packed: np.ndarray) -> list[np.ndarray]:
        packed = packed.astype(np.int64)
        words = [packed >> (self.word * place) & (2**self.word - 1) for place in reversed(range(PHRASE_WORDS - 1))]
        return [packed >> (self.word * (PHRASE_WORDS - 1)) | (high << self.first), *words]


def _phrase_counts(shards: DataFrame, packing: Packing, ranges: int) -> DataFrame:
    """``lang``, ``w1``, ``w2``, ``w3`` and ``n`` of every phrase with at least ``LEAST_COUNT`` occurrences."""
    spread = qf.Permutation(packing.bits)
    range_bits = min((ranges - 1).bit_length(), packing.bits - 1)
    bits = packing.bits - range_bits
    filter_kinds = [pa.string(), pa.int64(), pa.int64(), pa.int32(), pa.binary(), pa.binary(), pa.binary()]
    filter_names = ["lang", "high", "range", "size", "quotients", "remainders", "counts"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                shard = batch.slice(row, 1).to_pydict()
                known = np.zeros(shard["size"][0], dtype=np.int64)
                places, ids = shard["places"][0], shard["ids"][0]
                known[places or []] = ids or []
                filters = _filters(known[np.frombuffer(shard["codes"][0], dtype=np.uint32)])
                rows = [(shard["lang"][0], *one) for one in filters]
                columns = zip(*rows, strict=True) if rows else [[]] * len(filter_names)
                yield pa.RecordBatch.from_arrays([pa.array(column, type=kind) for column, kind in zip(columns, filter_kinds, strict=True)], names=filter_names)

    def _filters(text: np.ndarray) -> Iterator[tuple]:
        """Filters of all phrases of a text given as word numbers, in which zero belongs to no phrase."""
        following = [np.concatenate((text[place:], np.zeros(place, dtype=np.int64))) for place in range(PHRASE_WORDS)]
        pair = (following[0] > 0) & (following[1] > 0)
        triple = pair & (following[2] > 0)
        words = [
            np.concatenate((np.zeros(pair.sum(), dtype=np.int64), following[0][triple])),
            np.concatenate((following[0][pair], following[1][triple])),
            np.concatenate((following[1][pair], following[2][triple])),
        ]
        high, packed = packing.pack(words)
        for one in np.unique(high).tolist():
            numbers, counts = np.unique(spread.apply(packed[high == one]), return_counts=True)
            part = (numbers >> np.uint64(bits)).astype(np.int64)
            cuts = np.flatnonzero(np.diff(part, prepend=-1)).tolist()
            for start, end in zip(cuts, [*cuts[1:], len(part)], strict=True):
                yield one, int(part[start]), *qf.store(numbers[start:end] & np.uint64(2**bits - 1), counts[start:end], bits)

    def merged(rows: pa.Table) -> pa.Table:
        stored = zip(*(rows.column(name).to_pylist() for name in ("size", "quotients", "remainders", "counts")), strict=True)
        numbers, counts = qf.merge([qf.load(*one, bits) for one in stored])
        common = counts >= LEAST_COUNT
        lang, high, part = (rows.column(name)[0].as_py() for name in ("lang", "high", "range"))
        words = packing.unpack(high, spread.undo(numbers[common] | np.uint64(part << bits)))
        told = [pa.array([lang] * int(common.sum()), type=pa.string()), *map(pa.array, words), pa.array(counts[common].astype(np.int64))]
        return pa.table(told, names=["lang", "w1", "w2", "w3", "n"])

    filters = shards.mapInArrow(count, "lang string, high long, range long, size int, quotients binary, remainders binary, counts binary")
    return filters.groupBy("lang", "high", "range").applyInArrow(merged, "lang string, w1 long, w2 long, w3 long, n long")


def _score(left: str, right: str) -> Column:
    """``floor(1000000 * a * a / (left * right))`` in exact arithmetic."""
    return F.expr(f"(1000000BD * cast(a AS decimal(16,0)) * cast(a AS decimal(16,0))) div (cast({left} AS decimal(16,0)) * cast({right} AS decimal(16,0)))")


def _scored(phrases: DataFrame, words: DataFrame) -> DataFrame:
    """Candidates with the counts ``l`` and ``r`` of the parts of their lowest-scoring cut, and its ``score``."""
    single = words.select("lang", F.col("word_id").alias("id"), F.col("n").alias("f"))
    pairs = phrases.where("w1 = 0").select("lang", F.col("w2").alias("one"), F.col("w3").alias("two"), F.col("n").alias("f"))

    def word(name: str, count: str) -> DataFrame:
        return single.select("lang", F.col("id").alias(name), F.col("f").alias(count))

    def pair(one: str, two: str, count: str) -> DataFrame:
        return pairs.select("lang", F.col("one").alias(one), F.col("two").alias(two), F.col("f").alias(count))

    phrases = phrases.withColumnRenamed("n", "a")
    short = phrases.where("w1 = 0").join(word("w2", "l"), ["lang", "w2"]).join(word("w3", "r"), ["lang", "w3"])
    short = short.select("lang", "w1", "w2", "w3", "a", "l", "r", _score("l", "r").alias("score"))
    long = phrases.where("w1 > 0").join(word("w1", "l1"), ["lang", "w1"]).join(word("w3", "r2"), ["lang", "w3"])
    long = long.join(pair("w2", "w3", "r1"), ["lang", "w2", "w3"]).join(pair("w1", "w2", "l2"), ["lang", "w1", "w2"])
    # Structs compare field by field: the lowest score, and of equal ones the earliest cut.
    cuts = [F.struct(_score(f"l{k}", f"r{k}").alias("score"), F.lit(k).alias("k"), F.col(f"l{k}").alias("l"), F.col(f"r{k}").alias("r")) for k in (1, 2)]
    long = long.withColumn("cut", F.least(*cuts)).select("lang", "w1", "w2", "w3", "a", "cut.l", "cut.r", "cut.score")
    return short.union(long)


def _not_within_longer(phrases: DataFrame) -> DataFrame:
    """Drop pairs of words that mostly occur inside one phrase of three."""
    long = phrases.where("w1 > 0")
    inside = long.select("lang", "w1", "w2", "n").union(long.select("lang", "w2", "w3", "n")).toDF("lang", "w2", "w3", "longer")
    covered = inside.groupBy("lang", "w2", "w3").agg(F.max("longer").alias("longer")).withColumn("w1", F.lit(0).cast("long"))
    joined = phrases.join(covered, ["lang", "w1", "w2", "w3"], "left")
    return joined.where(f"longer IS NULL OR 100 * longer < {WITHIN_LONGER} * n").drop("longer")


def collocations(df: DataFrame, top: int, lang_column: str = "lang", text_column: str = "text") -> DataFrame:
    """The ``top`` phrases of every language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.

    ``a`` counts the phrase, ``l`` and ``r`` the parts of the cut that explains
    it best, ``n`` all words of the language.  Phrases do not reach over
    punctuation or line ends; only A-Z are lowered.  A null text has no words, a
    null language counts as ``und``, and repeated rows count as often as they
    are there.  A language without phrases gives no rows.
    """
    texts = df.select(F.coalesce(F.col(lang_column).cast("string"), F.lit(UNKNOWN_LANGUAGE)).alias("lang"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    shards = materialize(_shards(texts))
    # The first entry of each list ends pieces; it is no word.
    listed = shards.select("shard", "lang", F.posexplode(F.arrays_zip("words", "counts")).alias("place", "entry")).where("place > 0")
    counted = materialize(listed.groupBy("lang", F.col("entry.words").alias("word")).agg(F.sum("entry.counts").alias("n")))
    totals = counted.groupBy("lang").agg(F.sum("n").alias("words"))
    words = materialize(surrogate_keys(counted.where(f"n >= {LEAST_COUNT}"), ["lang", "word"], "word_id"))
    size, occurrences = words.agg(F.coalesce(F.max("word_id"), F.lit(0)), F.coalesce(F.sum("n"), F.lit(0))).first()
    common = listed.select("shard", "place", "lang", F.col("entry.words").alias("word")).join(words, ["lang", "word"])
    own = common.groupBy("shard").agg(F.collect_list(F.struct("place", "word_id")).alias("own"))
    numbered = shards.select("shard", "lang", F.size("words").alias("size"), "codes").join(own, "shard")
    numbered = numbered.select("lang", "size", "codes", F.col("own.place").alias("places"), F.col("own.word_id").alias("ids"))
    phrases = materialize(_phrase_counts(numbered, Packing(size), -(-occurrences // RANGE_WORDS) or 1))
    scored = _scored(phrases, words).join(_not_within_longer(phrases).select("lang", "w1", "w2", "w3"), ["lang", "w1", "w2", "w3"])
    # All phrases that tie with the last one stay until their words decide.
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"))
    leading = scored.withColumn("tied", F.rank().over(best)).where(F.col("tied") <= top).drop("tied")
    for place in range(1, PHRASE_WORDS + 1):
        spelled = words.select("lang", F.col("word_id").alias(f"w{place}"), F.col("word").alias(f"word{place}"))
        leading = leading.join(spelled, ["lang", f"w{place}"], "left")
    named = leading.withColumn("phrase", F.concat_ws(" ", "word1", "word2", "word3"))
    ranked = named.withColumn("rank", F.row_number().over(best.orderBy(F.desc("score"), F.desc("a"), "phrase"))).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", F.col("words").alias("n"), "score")
