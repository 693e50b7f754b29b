"""Find and remove benchmark passages in training texts.

All windows of the benchmark's words go, as hashes, into one set that every
executor holds.  Each document's words pass by as windows of the same lengths;
those whose hash is in the set are compared word for word, and the words that a
true match covers are hits.  Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words: runs of digits, lower-case letters and any characters beyond ASCII.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Letters that are lowered before words are cut; other scripts keep their case.
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Benchmark windows that may be sent to every executor, about 200 bytes each; more are joined by a shuffle.
BROADCAST_WINDOWS = 1_000_000


def words_of(text: Column) -> Column:
    """The normalised words of a text; none for null."""
    text = F.coalesce(text, F.lit(""))
    # lower() is faster, and the same for texts of ASCII characters alone.
    lowered = F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))
    return F.array_remove(F.split(F.regexp_replace(lowered, SEPARATORS, " "), " "), "")


def window_key(words: Column, start: Column, length: int) -> Column:
    """Hash of ``length`` words from ``start`` (counted from 0) on."""
    return F.xxhash64(F.lit(length), *(F.get(words, start + place) for place in range(length)))


def benchmark_windows(benchmark: DataFrame, item_column: str, text_column: str, size: int) -> DataFrame:
    """Each distinct window once: ``key``, ``window`` (its words) and ``items`` that hold it.

    An item with fewer than ``size`` words is one window by itself.
    """
    items = benchmark.select(F.col(item_column).cast("string").alias("item"), words_of(F.col(text_column)).alias("words"))
    last = F.greatest(F.size("words") - size, F.lit(0))
    windows = items.where(F.size("words") > 0).select(
        "item", F.explode(F.transform(F.sequence(F.lit(0), last), lambda start: F.slice("words", start + 1, size))).alias("window")
    )
    keyed = windows.groupBy("window").agg(F.collect_set("item").alias("items"))
    length = F.size("window")
    key = F.coalesce(*(F.when(length == n, window_key(F.col("window"), F.lit(0), n)) for n in range(1, size + 1)))
    return keyed.select(key.alias("key"), "window", "items")


def find_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    size: int = 10,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
) -> DataFrame:
    """Words of each document that lie in a benchmark window.

    Returns ``id``, ``n_words``, ``spans`` (start and end of each hit run, in
    words, end exclusive), ``n_hit`` and ``items`` (ids of the benchmark items
    found, sorted as strings).  Every row gives one row, repeated rows and null
    ids included; a null or empty text has no words, and an empty benchmark hits
    nothing.  Items with a null id hit words but are not named.
    """
    windows = benchmark_windows(benchmark, item_column, item_text_column, size).persist()
    measured = windows.agg(F.count("*"), F.collect_set(F.size("window"))).first()
    lengths = sorted(measured[1], reverse=True) or [size]
    if measured[0] <= BROADCAST_WINDOWS:
        windows = F.broadcast(windows)

    placed = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("id"), words_of(F.col(text_column)).alias("words")
    ).select("row", "id", "words", F.size("words").cast("long").alias("n_words"), F.posexplode_outer("words").alias("start", "word"))
    # Items shorter than a window are rare; only their lengths cost further keys.
    keys = [window_key(F.col("words"), F.col("start"), length) for length in lengths]
    placed = placed.withColumn("key", keys[0] if len(keys) == 1 else F.explode(F.array(*keys)))
    true_match = F.slice("words", F.col("start") + 1, F.size("window")) == F.col("window")
    found = (
        placed.join(windows, "key", "left")
        .select("row", "id", "n_words", "start", F.when(true_match, F.struct("start", F.size("window").alias("length"), "items")).alias("hit"))
        .where(F.col("hit").isNotNull() | F.coalesce(F.col("start") == 0, F.lit(True)))
    )
    hits = found.groupBy("row").agg(
        F.first("id").alias("id"), F.first("n_words").alias("n_words"), F.sort_array(F.collect_set("hit")).alias("hits")
    )
    spans = hits.select(
        "id",
        "n_words",
        _runs(F.col("hits")).alias("spans"),
        F.sort_array(F.array_compact(F.array_distinct(F.flatten("hits.items")))).alias("items"),
    )
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return spans.select("id", "n_words", "spans", n_hit.alias("n_hit"), "items")


def _runs(hits: Column) -> Column:
    """Overlapping or touching windows, sorted by start, joined into runs."""
    empty = F.array().cast("array<struct<start:int,end:int>>")

    def add(runs: Column, hit: Column) -> Column:
        end = hit["start"] + hit["length"]
        last = F.get(runs, F.size(runs) - 1)
        joined = F.struct(last["start"].alias("start"), F.greatest(last["end"], end).alias("end"))
        alone = F.struct(hit["start"].alias("start"), end.alias("end"))
        return F.when(
            F.coalesce(last["end"] >= hit["start"], F.lit(False)),
            F.concat(F.slice(runs, 1, F.size(runs) - 1), F.array(joined)),
        ).otherwise(F.concat(runs, F.array(alone)))

    return F.aggregate(hits, empty, add)


def without_overlap(docs: DataFrame, benchmark: DataFrame, size: int = 10, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents that hold no benchmark window, with all their columns; rows without an id are judged like any other.

    Rows that repeat an id go together: if one of them holds a window, all go.
    """
    hit = find_overlap(docs, benchmark, size, id_column, text_column).where("n_hit > 0").select(F.col("id").alias("hit_id")).distinct()
    return docs.join(hit, docs[id_column].eqNullSafe(hit["hit_id"]), "left_anti")
