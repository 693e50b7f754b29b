"""Groups of texts that share most of their word shingles, by min-max hashing.

Under each permutation of the shingle hashes a text keeps both the smallest and
the largest value, so half as many permutations give a signature of the same
length.  Texts whose signatures agree in a band are candidates.

Texts with equal shingle sets count once.  In a bucket of candidates every text
is compared with one leader, the text that shares buckets with the most others,
which is what copies have in common.  Where that leaves several groups in a
bucket, another leader takes a turn, until a turn finds no new link.  This joins
large groups at one comparison for each text and turn.  Buckets that still hold
several groups are then searched whole, in blocks: where signatures of two groups
agree often enough, their texts are compared.  Every link is confirmed on the
full shingle sets.
"""

from __future__ import annotations

from functools import lru_cache
from math import ceil, floor, log, log1p, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ledgerline.llm.batches import id_and_text, kept_by_worker, map_texts
from ledgerline.llm.components import components
from ledgerline.session import materialize

SHINGLE_WORDS = 5
#: Links need 100 * shared shingles >= similarity * all shingles of both texts; this one holds unless another is given.
SIMILARITY = 85
#: A band holds 6 values, the smallest and the largest of 3 permutations.
BAND_PERMUTATIONS = 3
#: Chance that two long texts at the threshold agree in no band.
MISSED = 1 / 80_000
#: Texts of a bucket that are compared in one block.
BLOCK = 2048
#: Shingles of texts that a task keeps while it compares them (8 bytes each).
HELD_SHINGLES = 5_000_000
#: Distinct words whose hashes a worker remembers before it starts afresh.
REMEMBERED = 200_000
#: Ids that may be sent to every executor (8 bytes each); more are joined by a shuffle.
BROADCAST_IDS = 2_000_000

_PLACES = np.random.default_rng(20).integers(0, 2**63, SHINGLE_WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def bands_for(similarity: int) -> int:
    """Bands that texts of this similarity need; equal texts are found without any."""
    return ceil(log(MISSED) / log1p(-((min(similarity, 99) / 100) ** (2 * BAND_PERMUTATIONS))))


def least_agreement(similarity: int) -> int:
    """Signature values in which a pair must agree: four deviations below the average of pairs at the threshold."""
    values, share = 2 * BAND_PERMUTATIONS * bands_for(similarity), similarity / 100
    return floor(values * share - 4 * sqrt(values * share * (1 - share)))


@lru_cache
def permutations(bands: int) -> tuple[np.ndarray, np.ndarray]:
    """Odd factors that permute the hashes, and those that join the values of each band; the same in every process."""
    random = np.random.default_rng(bands)
    sizes = bands * BAND_PERMUTATIONS, (bands, 2 * BAND_PERMUTATIONS)
    return tuple(random.integers(0, 2**63, size, dtype=np.uint64) * np.uint64(2) + np.uint64(1) for size in sizes)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values, one to one."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


class WordHashes(dict):
    """Hash of each word, computed when first asked for."""

    def __missing__(self, word: bytes) -> int:
        self[word] = found = xxh64_intdigest(word)
        return found


def word_hashes() -> WordHashes:
    """One table per Python worker."""
    return kept_by_worker("word hashes", WordHashes)


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted hashes of the distinct five-word shingles; a shorter text is one shingle, one without words none.

    Words are cut at ASCII white space, and only A-Z are lowered, as bytes do.
    """
    hashes = word_hashes()
    if len(hashes) > REMEMBERED:
        hashes.clear()
    words = (text or "").encode().lower().split()
    found = np.fromiter(map(hashes.__getitem__, words), dtype=np.uint64, count=len(words))
    if len(found) < SHINGLE_WORDS:
        return mix((found * _PLACES[: len(found)]).sum(keepdims=True) + np.uint64(len(found))) if len(found) else found
    windows = len(found) - SHINGLE_WORDS + 1
    combined = sum(found[place : place + windows] * _PLACES[place] for place in range(SHINGLE_WORDS))
    combined = np.sort(mix(combined))
    return combined[np.concatenate(([True], combined[1:] != combined[:-1]))]


def signatures(sets: list[np.ndarray], bands: int) -> tuple[np.ndarray, np.ndarray]:
    """Band keys of non-empty shingle sets, and one byte of each of their signature values; a row each."""
    factors, in_band = permutations(bands)
    joined = np.concatenate(sets)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    keys = np.zeros((len(sets), bands), dtype=np.uint64)
    values = np.empty((len(sets), 2 * len(factors)), dtype=np.uint8)
    for number, factor in enumerate(factors):
        band, place = divmod(number, BAND_PERMUTATIONS)
        permuted = joined * factor
        for end, extreme in enumerate((np.minimum, np.maximum)):
            value = mix(extreme.reduceat(permuted, starts))
            values[:, 2 * number + end] = value.astype(np.uint8)
            keys[:, band] += value * in_band[band, 2 * place + end]
    return mix(keys), values


def sketch(docs: DataFrame, id_type: str, bands: int) -> DataFrame:
    """``id``, ``n_shingles``, ``same`` (equal for equal shingle sets), ``bands`` and ``signature`` of every row."""

    def make():
        def apply(rows: dict[str, list]) -> dict[str, list]:
            sets = [shingle_set(text) for text in rows["text"]]
            filled = [own for own in sets if len(own)]
            keys, values = signatures(filled, bands) if filled else (np.empty(0, np.uint64), [])
            keys, values = iter(keys.view(np.int64).tolist()), iter(values)
            return {
                "id": rows["id"],
                "n_shingles": list(map(len, sets)),
                "same": [f"{xxh64_intdigest(own.tobytes()):016x}{xxh64_intdigest(own.tobytes(), 1):016x}" for own in sets],
                "bands": [next(keys) if len(own) else [] for own in sets],
                "signature": [next(values).tobytes() if len(own) else b"" for own in sets],
            }

        return apply

    return map_texts(docs, make, f"id {id_type}, n_shingles long, same string, bands array<long>, signature binary", "text")


def are_similar(one: np.ndarray, two: np.ndarray, similarity: int) -> bool:
    shared = len(np.intersect1d(one, two, assume_unique=True))
    return 100 * shared >= similarity * (len(one) + len(two) - shared)


def confirmed(pairs: DataFrame, docs: DataFrame, similarity: int) -> DataFrame:
    """Those of the pairs ``a``, ``b`` whose full shingle sets are similar enough."""
    pairs = materialize(pairs)
    ids = materialize(pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct())
    # Only texts of candidate pairs are moved.
    texts = docs.join(F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids, "id", "left_semi")
    both = pairs.join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b").join(
        texts.select(F.col("id").alias("a"), "text"), "a"
    )

    def make():
        latest: list = [None, None]

        def similar(text: str, other: str) -> bool:
            # Pairs of one text follow each other, so its set is kept.
            if latest[0] != text:
                latest[:] = text, shingle_set(text)
            return are_similar(latest[1], shingle_set(other), similarity)

        def apply(rows: dict[str, list]) -> dict[str, list]:
            kept = [similar(*texts) for texts in zip(rows["text"], rows["text_b"], strict=True)]
            return {name: [value for value, keep in zip(rows[name], kept, strict=True) if keep] for name in ("a", "b")}

        return apply

    id_type = pairs.schema["a"].dataType.simpleString()
    return map_texts(both.select("a", "b", "text", "text_b"), make, f"a {id_type}, b {id_type}", "text")


def _bucket_members(distinct: DataFrame) -> DataFrame:
    """Texts that share a bucket: ``key``, ``id``, ``n`` and ``shares``, with how many texts they share buckets.

    The text that many others were copied from shares the most.
    """
    members = materialize(distinct.select(F.col("first").alias("id"), "n", F.explode("bands").alias("key")))
    sizes = members.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    shared = materialize(members.join(sizes, "key"))
    return materialize(shared.join(shared.groupBy("id").agg(F.sum("size").alias("shares")), "id").drop("size"))


def _pairs(members: DataFrame, groups: DataFrame | None, similarity: int) -> DataFrame:
    """One leader of every bucket (``a``) with each other text (``b``) of the bucket that is not in its group.

    The first leader is the text that shares most.  Once there are groups, the
    leader is a text that this one did not draw into its own group.
    """
    leader = F.max(F.struct("shares", "id", "n", "own")).alias("leader")
    if groups is None:
        members = members.withColumn("own", F.col("id"))
        leaders = members.groupBy("key").agg(leader)
    else:
        own = groups.select("id", F.col("component").alias("own"))
        members = materialize(members.join(own, "id", "left").withColumn("own", F.coalesce("own", "id")))
        first = members.groupBy("key").agg(leader).select("key", F.col("leader.own").alias("first_own"))
        leaders = members.join(first, "key").where("own <> first_own").groupBy("key").agg(leader)
    return (
        members.join(leaders, "key")
        .where("own <> leader.own")
        .where(f"100 * least(n, leader.n) >= {similarity} * greatest(n, leader.n)")
        .select(F.col("leader.id").alias("a"), F.col("id").alias("b"))
        .distinct()
    )


class ShingleSets(dict):
    """Shingle sets of texts by row, computed when first asked for and forgotten once they take too much room."""

    def __init__(self, texts: pa.Array) -> None:
        super().__init__()
        self.texts, self.held = texts, 0

    def __missing__(self, row: int) -> np.ndarray:
        if self.held > HELD_SHINGLES:
            self.clear()
            self.held = 0
        self[row] = found = shingle_set(self.texts[row].as_py())
        self.held += len(found)
        return found


def _across_groups(members: DataFrame, groups: DataFrame, distinct: DataFrame, docs: DataFrame, similarity: int) -> DataFrame:
    """Links ``a``, ``b`` between different groups in a bucket, confirmed on the full shingle sets.

    A large bucket is cut into blocks, and every two blocks meet in one task, so
    no group of rows holds more than two of them.  Texts with close signatures
    are compared unless their groups have met already, so a task gives fewer
    links than it has texts.  A pair is compared in the first bucket it shares.
    """
    least = least_agreement(similarity)
    own = groups.select("id", F.col("component").alias("own"))
    members = members.select("key", "id").join(own, "id", "left").withColumn("own", F.coalesce("own", "id"))
    mixed = members.groupBy("key").agg(F.count("*").alias("size"), F.min("own").alias("low"), F.max("own").alias("high"))
    mixed = mixed.where("low <> high").select("key", F.ceil(F.col("size") / BLOCK).alias("blocks"))
    signed = members.join(materialize(mixed), "key").join(distinct.select(F.col("first").alias("id"), "signature", "bands"), "id").join(docs, "id")
    dealt = signed.withColumn("block", F.pmod(F.xxhash64("id"), "blocks")).withColumn(
        "other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    )
    blocks = F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two")
    dealt = dealt.select("key", *blocks, "block", "id", "own", "signature", "bands", "text")

    def links(rows: pa.Table) -> pa.Table:
        ids, own = (rows.column(name).combine_chunks() for name in ("id", "own"))
        own = own.dictionary_encode().indices.to_numpy().copy()
        block = rows.column("block").to_numpy()
        within = rows.column("one")[0] == rows.column("two")[0]
        values = np.frombuffer(b"".join(rows.column("signature").to_pylist()), dtype=np.uint8).reshape(len(ids), -1)
        bands = rows.column("bands").combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        key = rows.column("key")[0].as_py()
        sets = ShingleSets(rows.column("text"))
        left, right = [], []
        # Texts of the largest group meet all others when those take their turn.
        for row in np.flatnonzero(own != np.bincount(own).argmax()).tolist():
            others = np.flatnonzero((own != own[row]) & (within | (block != block[row])))
            others = others[np.count_nonzero(values[others] == values[row], axis=1) >= least]
            others = others[bands[row][np.argmax(bands[others] == bands[row], axis=1)] == key]
            for other in others.tolist():
                if own[other] != own[row] and are_similar(sets[row], sets[other], similarity):
                    own[own == own[other]] = own[row]
                    left.append(row)
                    right.append(other)
        return pa.table({"a": ids.take(pa.array(left, pa.int64())), "b": ids.take(pa.array(right, pa.int64()))})

    id_type = distinct.schema["first"].dataType.simpleString()
    return dealt.groupBy("key", "one", "two").applyInArrow(links, f"a {id_type}, b {id_type}")


def near_duplicate_groups(
    df: DataFrame, id_column: str = "doc_id", text_column: str = "text", similarity: int = SIMILARITY
) -> DataFrame:
    """``id``, ``n_shingles`` and ``component`` (smallest id of the group) of every row.

    Two texts are linked if they share at least ``similarity`` percent of their shingles.
    Texts without words have no shingles and stand alone.  Rows without an id
    are measured but not compared; their component is null.  Rows that repeat an
    id count as versions of one document: a link to one is a link to all.
    """
    id_type = df.schema[id_column].dataType.simpleString()
    docs = id_and_text(df, id_column, text_column)
    sketches = materialize(sketch(docs, id_type, bands_for(similarity)))
    compared = sketches.where("id IS NOT NULL AND n_shingles > 0")
    distinct = materialize(
        compared.groupBy("same").agg(
            F.min("id").alias("first"), *(F.first(name).alias(name) for name in ("n_shingles", "bands", "signature"))
        ).withColumnRenamed("n_shingles", "n")
    )
    links, groups = None, None
    members = _bucket_members(distinct)
    while (found := materialize(confirmed(_pairs(members, groups, similarity), docs, similarity))).count():
        links = found if links is None else links.union(found)
        groups = components(links)
    groups = components(found) if groups is None else groups
    rest = materialize(_across_groups(members, groups, distinct, docs, similarity))
    if rest.count():
        groups = components(rest if links is None else links.union(rest))
    named = distinct.select("same", "first").join(groups, F.col("first") == F.col("id"), "left").select(
        "same", F.coalesce("component", "first").alias("component")
    )
    return sketches.join(named, "same", "left").select(
        "id", "n_shingles", F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component")
    )


def without_near_duplicates(
    df: DataFrame, id_column: str = "doc_id", text_column: str = "text", similarity: int = SIMILARITY
) -> DataFrame:
    """The first document of every group, with all its columns; rows without an id stay."""
    groups = near_duplicate_groups(df, id_column, text_column, similarity)
    copies = groups.where("component <> id").select(F.col("id").alias("copy_id")).distinct()
    return df.join(copies, df[id_column] == copies["copy_id"], "left_anti")
