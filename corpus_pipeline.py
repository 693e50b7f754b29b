"""Prepare raw documents for training a language model, stage by stage.

Every stage reads what the one before it wrote, so a run can be followed, and
resumed, between stages.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.benchmark_overlap import without_overlap
from ledgerline.llm.languages import UNKNOWN, fit_languages, language_of
from ledgerline.llm.near_duplicates import without_near_duplicates
from ledgerline.llm.queries import table, tokenizer
from ledgerline.llm.secret_spans import without_secrets
from ledgerline.llm.token_ids import encode_texts
from ledgerline.session import materialize

#: Below this share of letters in one language, a text is a jumble rather than a text with quotations.
LEAST_SHARE = 0.35
#: Texts that share this many percent of their word shingles are copies of one another.
COPY_SIMILARITY = 80


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a main language; those without letters or with no language that leads go.

    If no document names its language, none can be told, and all texts with letters stay.
    """
    model = fit_languages(docs)
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language_of(docs, F.col("text"), model)
    judged = docs.withColumn("_language", found)
    kept = (F.col("_language.lang") != UNKNOWN) & (F.col("_language.score") >= LEAST_SHARE)
    return judged.where(kept).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of every group of near duplicates."""
    return without_near_duplicates(docs, similarity=COPY_SIMILARITY)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark."""
    return without_overlap(docs, table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with ``[secret]`` in place of each secret and their length measured anew."""
    masked = docs.withColumn("text", without_secrets("text"))
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, checked by decoding them: ``doc_id``, ``n_tokens``, ``ids``, ``round_trip``."""
    keyed = docs.withColumn("key", F.struct("doc_id", F.xxhash64("text").alias("hash")))
    encoded = encode_texts(keyed, tokenizer("byte_bpe_50k.json"), "key", decode=True)
    return encoded.select("id.doc_id", "n_tokens", "ids", (F.xxhash64("text") == F.col("id.hash")).alias("round_trip"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("languages", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("benchmark_passages", drop_benchmark_passages),
    ("secrets", mask_secrets),
    ("token_ids", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` in ``sf_dir``; each result is written and read again."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
