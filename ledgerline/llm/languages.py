"""Languages of texts, also of texts that mix them.

A model holds how often the letter triples of each language occur.  For every
word, its script leaves some candidate languages, and its triples score them.
The Viterbi algorithm then labels the words of a text with the likeliest
sequence of languages, in which every switch costs a penalty; runs of one label
are the text's language spans.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.batches import kept_by_worker
from ledgerline.session import materialize

#: Where the blocks of another script begin; letters below the first are Latin.
SCRIPT_STARTS = (0x370, 0x400, 0x530, 0x590, 0x600, 0x900, 0xE00, 0x10A0, 0x1100, 0x1E00, 0x1F00, 0x3040, 0x30A0, 0x3400, 0xAC00, 0xD7B0)
#: A language is a candidate for a script that at least this share of its letters is written in.
SCRIPT_SHARE = 0.01
#: Log-likelihood that a switch to another language costs: about what two clear words bring.
SWITCH = 12.0
#: Triples are told apart by a hash of this many values, so a model's size has a bound though it drops none.
TRIPLE_HASHES = 1 << 20
#: Distinct words whose scores a worker remembers before it starts afresh.
REMEMBERED = 700_000
UNKNOWN = "und"


def script(letter: str) -> int:
    """Number of the letter's script; Latin letters of the extended blocks count as Latin."""
    number = bisect_right(SCRIPT_STARTS, ord(letter))
    return 0 if number == SCRIPT_STARTS.index(0x1E00) + 1 else number


def letters_of(token: str) -> str:
    return token.lower() if token.isalpha() else "".join(filter(str.isalpha, token)).lower()


def triples(word: str) -> list[int]:
    """Hashes of the word's letter triples, its ends included."""
    padded = f" {word} "
    return [crc32(padded[at : at + 3].encode()) % TRIPLE_HASHES for at in range(len(padded) - 2)]


@dataclass
class LanguageModel:
    """Log-likelihoods of triples (a row each; the last is for unknown ones) and of scripts, by language."""

    languages: list[str]
    row_of: dict[int, int]
    likelihood: np.ndarray
    scripts: np.ndarray
    known: dict[str, int] = field(default_factory=dict)
    scores: list[np.ndarray] = field(default_factory=list)
    weights: list[np.ndarray] = field(default_factory=list)

    def words(self, tokens: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """For each token its score by language and its number of letters."""
        if len(self.known) > REMEMBERED:
            self.known.clear(), self.scores.clear(), self.weights.clear()
        if new := list(set(tokens).difference(self.known)):
            self._learn(new)
        if len(self.scores) > 1:
            self.scores[:], self.weights[:] = [np.concatenate(self.scores)], [np.concatenate(self.weights)]
        at = np.fromiter(map(self.known.__getitem__, tokens), dtype=np.int64, count=len(tokens))
        return self.scores[0][at], self.weights[0][at]

    def _learn(self, tokens: list[str]) -> None:
        words = [letters_of(token) for token in tokens]
        grams = [triples(word) if word else [] for word in words]
        counts = np.fromiter(map(len, grams), dtype=np.int64, count=len(words))
        unknown = len(self.row_of)
        rows = np.fromiter((self.row_of.get(gram, unknown) for gram in chain.from_iterable(grams)), dtype=np.int64, count=counts.sum())
        scores = np.zeros((len(words), len(self.languages)), dtype=np.float32)
        written = counts > 0
        if written.any():
            starts = (np.cumsum(counts) - counts)[written]
            scores[written] = np.add.reduceat(self.likelihood[rows], starts, axis=0)
            scores[written] += self.scripts[[script(word[0]) for word in words if word]]
        # Only differences between languages matter; the best gets 0.
        scores -= scores.max(axis=1, keepdims=True)
        self.known.update(zip(tokens, range(len(self.known), len(self.known) + len(tokens)), strict=True))
        self.scores.append(scores)
        self.weights.append(np.fromiter(map(len, words), dtype=np.int64, count=len(words)))


def best_labels(scores: np.ndarray, lengths: np.ndarray, switch: float = SWITCH) -> np.ndarray:
    """Viterbi over many texts at once: the likeliest label of every word, with ``switch`` subtracted at each change.

    ``scores`` holds the words of all texts in turn.  Texts are ordered by
    length, so that step ``t`` works on the texts that have a word ``t``.
    """
    starts = np.cumsum(lengths) - lengths
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = starts[order], lengths[order]
    steps = int(lengths[0]) if len(lengths) else 0
    running = np.searchsorted(-lengths, -np.arange(steps), side="left")
    value = np.zeros((len(lengths), scores.shape[1]), dtype=np.float64)
    stays = np.ones(scores.shape, dtype=bool)
    best_before = np.zeros(len(scores), dtype=np.int16)
    for step in range(steps):
        active = running[step]
        at, now = starts[:active] + step, value[:active]
        best = now.argmax(axis=1)
        switched = now[np.arange(active), best][:, None] - switch
        stays[at], best_before[at] = now >= switched, best
        np.maximum(now, switched, out=now)
        now += scores[at]
    labels = np.zeros(len(scores), dtype=np.int16)
    label = value.argmax(axis=1)
    for step in range(steps - 1, -1, -1):
        active = running[step]
        at = starts[:active] + step
        labels[at] = own = label[:active]
        label[:active] = np.where(stays[at, own], own, best_before[at])
    return labels


def fit_languages(
    labelled: DataFrame, text_column: str = "text", language_column: str = "lang", texts_each: int = 4000, most_languages: int = 250
) -> LanguageModel | None:
    """Learn a model from about ``texts_each`` texts of every language, chosen row by row, so that copies leave room for others.

    Of more than ``most_languages`` different values, as stray ones in a
    language column are, the most frequent are learnt.  Rows without a text or
    language teach nothing; None without any rows.
    """
    labelled = labelled.select(F.col(text_column).alias("text"), F.col(language_column).alias("lang"), F.rand(0).alias("chance"))
    labelled = labelled.where("text IS NOT NULL AND lang IS NOT NULL")
    share = labelled.groupBy("lang").agg(F.count("*").alias("texts")).orderBy(F.desc("texts"), "lang").limit(most_languages)
    # Written, so that its size is known and the texts are not shuffled to meet it.
    chosen = labelled.join(materialize(share), "lang").where(F.col("chance") * F.col("texts") < texts_each)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: dict[str, Counter] = {}
        for batch in batches:
            for text, lang in zip(*batch.to_pydict().values(), strict=True):
                words.setdefault(lang, Counter()).update(text.split())
        for lang, counted in words.items():
            found: Counter = Counter()
            for token, times in counted.items():
                if word := letters_of(token):
                    for gram in triples(word):
                        found[gram] += times
                    # Scripts are counted beside the triples, below zero.
                    found[-1 - script(word[0])] += times * len(word)
            columns = [pa.array([lang] * len(found), pa.string()), pa.array(list(found), pa.int32()), pa.array(list(found.values()), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "gram", "times"])

    grams = chosen.select("text", "lang").mapInArrow(count, "lang string, gram int, times long")
    totals = grams.groupBy("lang", "gram").agg(F.sum("times").alias("times"))
    counts: dict[str, dict[int, int]] = {}
    for lang, gram, times in totals.toLocalIterator():
        counts.setdefault(lang, {})[gram] = times
    return _model(counts)


def _model(counts: dict[str, dict[int, int]]) -> LanguageModel | None:
    if not counts:
        return None
    languages = sorted(counts)
    grams = sorted({gram for found in counts.values() for gram in found if gram >= 0})
    table = np.array([[counts[lang].get(gram, 0) for lang in languages] for gram in [*grams, None]], dtype=np.float64)
    likelihood = np.log((table + 0.5) / (table.sum(axis=0) + 0.5 * len(table)))
    written = np.array([[counts[lang].get(-1 - number, 0) for lang in languages] for number in range(len(SCRIPT_STARTS) + 1)], dtype=np.float64)
    candidate = written / np.maximum(written.sum(axis=0), 1) >= SCRIPT_SHARE
    # A script that no language is written in leaves all of them.
    scripts = np.where(candidate | ~candidate.any(axis=1, keepdims=True), 0.0, -1000.0)
    return LanguageModel(languages, {gram: row for row, gram in enumerate(grams)}, likelihood.astype(np.float32), scripts.astype(np.float32))


LABEL = "struct<lang:string,score:double,spans:array<struct<lang:string,start:int,end:int>>>"


def language_of(df: DataFrame, text: Column, model: LanguageModel | None) -> Column:
    """Main language of a text, its share of the letters, and the language spans (in words cut at white space).

    ``und`` with score 0 for null, for texts without a letter, or without a model.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)
    span = pa.struct([("lang", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
    kind = pa.struct([("lang", pa.string()), ("score", pa.float64()), ("spans", pa.list_(span))])
    nothing = {"lang": UNKNOWN, "score": 0.0, "spans": []}

    def some(texts: list[str | None]) -> list[dict]:
        split = [(text or "").split() for text in texts]
        lengths = np.array([len(tokens) for tokens in split], dtype=np.int64)
        model = kept_by_worker(("languages", id(shared.value)), lambda: shared.value)
        scores, letters = model.words(list(chain.from_iterable(split)))
        labels = best_labels(scores, lengths)
        names, out, end = shared.value.languages, [], 0
        for length in lengths.tolist():
            start, end = end, end + length
            own = labels[start:end]
            share = np.bincount(own, weights=letters[start:end], minlength=len(names))
            if not share.any():
                out.append(nothing)
                continue
            turns = [0, *(np.flatnonzero(np.diff(own)) + 1).tolist(), length]
            spans = [{"lang": names[own[a]], "start": a, "end": b} for a, b in zip(turns, turns[1:], strict=False)]
            out.append({"lang": names[share.argmax()], "score": float(share.max() / share.sum()), "spans": spans})
        return out

    @F.arrow_udf(LABEL)
    def label(texts: pa.Array) -> pa.Array:
        if shared.value is None:
            return pa.array([nothing] * len(texts), kind)
        out: list[dict] = []
        for start in range(0, len(texts), 1000):
            out += some(texts.slice(start, 1000).to_pylist())
        return pa.array(out, kind)

    return label(text)
