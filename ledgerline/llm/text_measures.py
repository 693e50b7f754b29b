"""Measures of a text's quality as DataFrame expressions: symbols, repeated lines, repeated word windows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = "[ \\t-\\r]+"
SYMBOLS = "[#*$%&|<>]"
WINDOW = 3
#: Bits that hold a window's place in a text beside the upper bits of its hash.
PLACE_BITS = 28
_PLACE = (1 << PLACE_BITS) - 1


def with_measures(df: DataFrame, text_column: str = "text") -> DataFrame:
    """The other columns of ``df`` and the measures of its text, which is dropped.

    ``n_words``; ``word_chars``, the characters in words; ``n_symbols``;
    ``n_dup_lines``, the lines with a word that equal an earlier line; and
    ``n_repeat_words``, the words in windows of three that occur at least twice
    in the text.  A null or empty text measures 0 throughout.  Columns of ``df``
    with these names are replaced.
    """
    made = {"n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"}
    others = [df[name] for name in df.columns if name != text_column and name not in made]
    text = F.coalesce(df[text_column], F.lit(""))
    cut = df.select(*others, text.alias("_text"), F.array_remove(F.split(text, WHITE_SPACE), "").alias("_words"))
    others = [column for column in cut.columns if column not in ("_text", "_words")]
    lines = F.filter(F.split("_text", "\n"), lambda line: line.rlike("[^ \\t-\\r]"))
    return (
        cut.select(*others, "_text", "_words", lines.alias("_lines"), F.sort_array(_places("_words")).alias("_places"))
        .select(
            *others,
            F.size("_words").cast("long").alias("n_words"),
            F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
            F.regexp_count("_text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
            (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
            "_words",
            _alike("_places").alias("_alike"),
        )
        .withColumn("_alike", F.sort_array(F.transform("_alike", lambda at: F.struct(F.slice("_words", at + 1, WINDOW).alias("words"), at.alias("at")))))
        .withColumn("n_repeat_words", _covered("_alike"))
        .drop("_words", "_alike")
    )


def _places(words: str) -> Column:
    """For each window the upper bits of its hash with its place below them, so that sorting brings equal windows together."""
    words = F.col(words)
    keys = F.transform(
        words,
        lambda word, at: F.xxhash64(word, *(F.get(words, at + n) for n in range(1, WINDOW)))
        .bitwiseAND(F.lit(~_PLACE))
        .bitwiseOR(at.cast("long")),
    )
    return F.slice(keys, 1, F.greatest(F.size(words) - WINDOW + 1, F.lit(0)))


def _alike(places: str) -> Column:
    """Places of the windows whose hash a neighbour shares."""
    sorted_places = F.col(places)

    def shared(one: Column, at: Column) -> Column:
        own = F.shiftright(one, PLACE_BITS)
        return (own == F.shiftright(F.get(sorted_places, at + 1), PLACE_BITS)) | (
            own == F.shiftright(F.get(sorted_places, at - 1), PLACE_BITS)
        )

    return F.transform(
        F.filter(sorted_places, lambda one, at: F.coalesce(shared(one, at), F.lit(False))),
        lambda one: one.bitwiseAND(F.lit(_PLACE)).cast("int"),
    )


def _covered(windows: str) -> Column:
    """Words covered by the windows, sorted by their words, that equal a neighbour word for word."""
    windows = F.col(windows)
    repeated = F.filter(
        windows,
        lambda one, at: (one["words"] == F.get(windows, at + 1)["words"]).eqNullSafe(True)
        | (one["words"] == F.get(windows, at - 1)["words"]).eqNullSafe(True),
    )
    covered = F.flatten(F.transform(repeated, lambda one: F.array(*(one["at"] + n for n in range(WINDOW)))))
    return F.size(F.array_distinct(covered)).cast("long")
