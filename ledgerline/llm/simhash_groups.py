"""Groups of texts whose SimHash fingerprints differ in a few bits, found through deletion variants.

A fingerprint is cut into just enough segments that, within the allowed
distance, one segment differs by at most one bit (three segments for four bits).
Each segment is indexed once for every bit left out of it, so two close
fingerprints share an entry, and an equality join meets them.  Every link is
verified on the whole fingerprints.

Copies have one fingerprint and count once.  Fingerprints that agree in a whole
segment are joined first; the variants then look only for links between groups.
A task gives a link only if it joins two groups that are still separate, so a
dense group costs no more links than it has members.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ledgerline.llm.batches import id_and_text, map_texts
from ledgerline.llm.components import components
from ledgerline.session import materialize

SHINGLE_WORDS = 4
SEED = 42
#: Fingerprints link at so many differing bits, or fewer.
DISTANCE = 4
#: Shingles whose bits are counted at once.
COUNTED = 50_000
#: Entries of the index with more fingerprints than this are searched outwards from one of them, not pair by pair.
PAIRWISE = 32


def fingerprint(text: str | None) -> int:
    """The SimHash of a text's word shingles, repeats included; zero for a text without words.

    Words are cut at ASCII white space, and only A-Z are lowered, as bytes do.
    A text of fewer words than a shingle is one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    after = np.cumsum(np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 1)
    starts = np.concatenate(([0], after[: -min(SHINGLE_WORDS, len(words))])).tolist()
    ends = (after[min(SHINGLE_WORDS, len(words)) - 1 :] - 1).tolist()
    votes = np.zeros(64, dtype=np.int64)
    for at in range(0, len(starts), COUNTED):
        spans = zip(starts[at : at + COUNTED], ends[at : at + COUNTED], strict=True)
        hashes = np.array([xxh64_intdigest(joined[start:end], SEED) for start, end in spans], dtype="<u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(starts), bitorder="little").view("<u8")[0])


def fingerprints(df: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id`` and ``print`` (the fingerprint's 64 bits as a long) of every row."""

    def make():
        def apply(rows: dict[str, list]) -> dict[str, list]:
            prints = np.array([fingerprint(text) for text in rows["text"]], dtype=np.uint64)
            return {"id": rows["id"], "print": prints.view(np.int64)}

        return apply

    id_type = df.schema[id_column].dataType.simpleString()
    return map_texts(id_and_text(df, id_column, text_column), make, f"id {id_type}, print long", "text")


def segments(distance: int) -> list[range]:
    """The bit positions of each segment; one segment of two close fingerprints differs by at most one bit."""
    cuts = np.linspace(0, 64, distance // 2 + 2).astype(int).tolist()
    return [range(start, end) for start, end in zip(cuts, cuts[1:], strict=False)]


def _entries(distance: int, variants: bool) -> Column:
    """A fingerprint's entries in the index: its segments as they are, or each with one of its bits left out."""
    masks = []
    for segment in segments(distance):
        whole = sum(1 << bit for bit in segment)
        masks += [whole & ~(1 << bit) for bit in segment] if variants else [whole]
    signed = np.array(masks, dtype=np.uint64).view(np.int64).tolist()
    return F.array(*(F.struct(F.lit(number).alias("variant"), F.col("print").bitwiseAND(F.lit(mask)).alias("bits")) for number, mask in enumerate(signed)))


class Groups:
    """Which groups a task has joined so far."""

    def __init__(self) -> None:
        self.parent: dict[int, int] = {}

    def top(self, group: int) -> int:
        while (above := self.parent.get(group, group)) != group:
            self.parent[group] = self.parent.get(above, above)
            group = above
        return group

    def join(self, one: int, two: int) -> bool:
        """Join two groups; false if they were one already."""
        one, two = self.top(one), self.top(two)
        self.parent[max(one, two)] = min(one, two)
        return one != two


def _close_pairs(entry: np.ndarray, prints: np.ndarray, groups: np.ndarray, distance: int) -> Iterator[tuple[int, int]]:
    """Groups linked by two close fingerprints of one entry; rows of an entry follow each other."""
    starts = np.flatnonzero(np.concatenate(([True], entry[1:] != entry[:-1])))
    sizes = np.diff(np.append(starts, len(entry)))
    small = np.repeat(sizes <= PAIRWISE, sizes)
    for apart in range(1, min(PAIRWISE, int(sizes.max()))):
        same = (entry[apart:] == entry[:-apart]) & small[apart:] & (groups[apart:] != groups[:-apart])
        at = np.flatnonzero(same)
        at = at[np.bitwise_count(prints[at] ^ prints[at + apart]) <= distance]
        yield from zip(groups[at].tolist(), groups[at + apart].tolist(), strict=True)
    for start, size in zip(starts[sizes > PAIRWISE].tolist(), sizes[sizes > PAIRWISE].tolist(), strict=True):
        yield from _spread(prints[start : start + size], groups[start : start + size], distance)


def _spread(prints: np.ndarray, groups: np.ndarray, distance: int) -> Iterator[tuple[int, int]]:
    """Links that connect all close fingerprints of a large entry, each reached once."""
    if groups.min() == groups.max():
        return
    left = np.arange(len(prints))
    while len(left):
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            at = reached.pop()
            near = np.bitwise_count(prints[left] ^ prints[at]) <= distance
            if near.any():
                found, left = left[near], left[~near]
                reached.extend(found.tolist())
                yield from ((int(groups[at]), group) for group in set(groups[found].tolist()))


def _links(prints: DataFrame, distance: int, variants: bool) -> DataFrame:
    """Links ``a``, ``b`` between the groups (``own``) of fingerprints that share an entry and are close."""
    indexed = prints.select("print", "own", F.explode(_entries(distance, variants)).alias("entry")).select("entry.*", "print", "own")

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        joined = Groups()
        held: list[list[np.ndarray]] = []

        def search() -> pa.RecordBatch:
            variant, bits, found, own = (np.concatenate(parts) for parts in zip(*held, strict=True))
            # Entries of different variants may have equal bits, so both tell them apart.
            changes = np.concatenate(([0], (variant[1:] != variant[:-1]) | (bits[1:] != bits[:-1])))
            pairs = _close_pairs(np.cumsum(changes), found.view(np.uint64), own, distance)
            kept = [pair for pair in pairs if joined.join(*pair)]
            return pa.RecordBatch.from_arrays([pa.array([pair[side] for pair in kept], type=pa.int64()) for side in (0, 1)], names=["a", "b"])

        for batch in batches:
            rows = [batch.column(name).to_numpy() for name in ("variant", "bits", "print", "own")]
            if not len(rows[0]):
                continue
            # The last entry may go on in the next batch, so it waits.
            last = np.flatnonzero((rows[0] != rows[0][-1]) | (rows[1] != rows[1][-1]))
            cut = last[-1] + 1 if len(last) else 0
            if held and (cut or held[-1][0][-1] != rows[0][0] or held[-1][1][-1] != rows[1][0]):
                held.append([column[:cut] for column in rows])
                yield search()
                held = []
            elif cut:
                held = [[column[:cut] for column in rows]]
                yield search()
                held = []
            held.append([column[cut:] for column in rows])
        if held:
            yield search()

    dealt = indexed.repartition("variant", "bits").sortWithinPartitions("variant", "bits")
    return dealt.mapInArrow(find, "a long, b long")


def simhash_groups(df: DataFrame, id_column: str = "doc_id", text_column: str = "text", distance: int = DISTANCE) -> DataFrame:
    """``id``, ``print`` and ``component`` (smallest id of the group) of every row.

    Two texts are linked if their fingerprints differ in at most ``distance``
    bits.  Null, empty and blank texts have fingerprint zero and are linked like
    any other.  Rows without an id get a fingerprint but no component, and link
    nothing.  Rows that repeat an id count as versions of one document: a link
    to one is a link to all.  An empty table gives an empty result.
    """
    rows = materialize(fingerprints(df, id_column, text_column))
    named = rows.where("id IS NOT NULL")
    # Documents that repeat an id tie their fingerprints together.
    spread = named.groupBy("id").agg(F.min("print").alias("a"), F.max("print").alias("most")).where("a < most")
    versions = named.join(spread, "id").select("a", "print").distinct()
    prints = materialize(named.groupBy("print").agg(F.min("id").alias("first")))
    near = materialize(_links(prints.withColumn("own", F.col("print")), distance, variants=False).union(versions))
    groups = components(near).select(F.col("id").alias("print"), F.col("component").alias("own"))
    grouped = materialize(prints.join(groups, "print", "left").withColumn("own", F.coalesce("own", "print")))
    far = components(_links(grouped, distance, variants=True))
    together = grouped.join(far.withColumnRenamed("id", "own"), "own", "left").withColumn("own", F.coalesce("component", "own"))
    together = materialize(together.select("print", "own", "first"))
    least = together.groupBy("own").agg(F.min("first").alias("component"))
    members = together.join(least, "own").select("print", "component")
    return rows.join(members, "print", "left").select("id", "print", F.when(F.col("id").isNotNull(), F.col("component")).alias("component"))
