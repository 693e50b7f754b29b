"""The text operators applied to whole tables: functions of (spark, data_dir) returning a DataFrame.

``data_dir`` holds ``documents``, ``pages``, ``benchmark`` and ``labels`` as
Parquet; ``TOKENIZER_DIR`` names the folder of tokenizer files.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.benchmark_overlap import find_overlap
from ledgerline.llm.collocations import collocations
from ledgerline.llm.id_files import read_id_files, write_id_files
from ledgerline.llm.languages import fit_languages, language_of
from ledgerline.llm.main_text import extract_main_text
from ledgerline.llm.near_duplicates import near_duplicate_groups
from ledgerline.llm.quality_rules import judge
from ledgerline.llm.secret_spans import secret_spans
from ledgerline.llm.simhash_groups import simhash_groups
from ledgerline.llm.text_measures import with_measures
from ledgerline.llm.token_counts import count_tokens
from ledgerline.llm.token_ids import encode_texts
from ledgerline.llm.warc_archives import read_archives, write_archives
from ledgerline.session import checkpoint_dir, materialize

CONTEXT_TOKENS = 1024
DOCUMENT_END = 2
PHRASES_PER_LANGUAGE = 2000


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new folder name where every executor can read and write."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}/{uuid.uuid4().hex}"


def token_id_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document, decode it again, and return digests of both, so that any two runs can be compared."""
    encoded = encode_texts(table(spark, data_dir, "documents"), tokenizer("byte_bpe_50k.json"), decode=True)
    return encoded.select(
        F.col("id").alias("doc_id"),
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document, and whether it is longer than a training context."""
    counts = count_tokens(table(spark, data_dir, "documents"), tokenizer("byte_bpe_50k.json"))
    return counts.select(
        F.col("id").alias("doc_id"), "n_bytes", "n_tokens", (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    )


def id_file_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token-id files, read the files back, and return each document's place and checksum."""
    path = shared_folder(spark, "token_ids")
    write_id_files(table(spark, data_dir, "documents"), path, tokenizer("word_bpe_49k.json"), DOCUMENT_END)
    return read_id_files(spark, path).select(
        F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures of every document and whether it is kept: long and varied enough, and within all proven cutoffs."""
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    documents = table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    # Written, as both the cutoffs and the verdicts read the measures.
    measured = materialize(with_measures(documents).withColumn("base_failed", failed))
    judged = judge(measured.where(~F.col("base_failed")), table(spark, data_dir, "labels"))
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    return (
        judged.select(*columns, (F.size("rejected_by") == 0).alias("kept"), "rejected_by")
        .union(measured.where("base_failed").select(*columns, F.lit(False), F.array().cast("array<string>")))
    )


def benchmark_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that lie in a passage of a benchmark item, and a digest of the items found."""
    found = find_overlap(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    return found.select(
        F.col("id").alias("doc_id"),
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    return extract_main_text(table(spark, data_dir, "pages")).select(
        F.col("id").alias("page_id"), "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def secrets_found(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts and a digest of the known shapes, and all spans."""
    found = table(spark, data_dir, "documents").select("doc_id", secret_spans("text").alias("found"))

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda one: F.concat_ws(":", one["kind"], one["start"], one["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda one: one["kind"] == kind)).cast("long").alias(f"n_{kind}")

    known = F.filter("found", lambda one: one["kind"] != "random")
    return found.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(written(known), 256).alias("base_sha256"), written(F.col("found")).alias("spans"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document by a model that never saw the held-out quarter of them."""
    documents = table(spark, data_dir, "documents").withColumn("held_out", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2)
    model = fit_languages(documents.where(~F.col("held_out")))
    return documents.select("doc_id", "held_out", language_of(documents, F.col("text"), model).alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of every document among texts that share most of their shingles; the first of each group is kept."""
    groups = near_duplicate_groups(table(spark, data_dir, "documents"), similarity=85)
    return groups.select(
        F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"), (F.col("id") == F.col("component")).alias("kept")
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all web pages to archives that hold each payload once, and return every record as read back."""
    path = shared_folder(spark, "archives")
    write_archives(table(spark, data_dir, "pages"), path)
    return read_archives(spark, path).select(
        F.col("id").cast("long").alias("page_id"),
        "payload_bytes",
        F.col("digest").alias("payload_digest"),
        "record_type",
        F.col("refers_to").cast("long").alias("refers_to"),
    )


def fingerprint_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of every document, and its group among documents whose fingerprints differ in a few bits."""
    groups = simhash_groups(table(spark, data_dir, "documents"), distance=4)
    fingerprint = F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint")
    return groups.select(F.col("id").alias("doc_id"), fingerprint, F.col("component").alias("component_id"))


def common_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of every language whose words occur together far more often than apart."""
    return collocations(table(spark, data_dir, "documents"), PHRASES_PER_LANGUAGE)
