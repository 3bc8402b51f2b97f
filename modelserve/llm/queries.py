"""The corpus jobs over a folder of tables, each a function of (spark, data_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelserve.llm import (
    decontamination,
    language_id,
    language_model,
    license_scan,
    line_dedup,
    mixing,
    phrases,
    quality_rules,
    repeated_passages,
    simhash,
    token_records,
    web_archive,
)

TOKENIZER_FILE = "byte_bpe_50k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def default_tokenizer() -> str:
    """The vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: word counts, the base verdict, and whether the learned rules keep it."""
    return quality_rules.judge(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    ).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
             "base_failed", "kept")


def model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its log10 probability under a language model and under word counts.

    A tenth of the documents, chosen by a checksum of the id, is held out.
    """
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    docs = read_table(spark, data_dir, "documents")
    return language_model.score(docs, F.coalesce(held_out, F.lit(False)))


def without_common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: lines, lines dropped as common to ten documents, digest of the rest."""
    kept = line_dedup.drop_common_lines(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents of the mix, with source, weight, epoch, block and order in the block."""
    mix = mixing.mixed(read_table(spark, data_dir, "documents"))
    return mix.select("document.doc_id", "document.source", "n_tokens", "weight", "epoch", "block", "position")


def licenses_found(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: exact license names and similar notices, with a score from 0 to 1."""
    found = license_scan.license_notices(read_table(spark, data_dir, "documents")).select("doc_id", "found.*")
    labels = F.array_union("name_labels", F.transform("notices", lambda n: n["label"]))
    best = F.array_max(F.transform("notices", lambda n: n["similarity"]))
    return found.select(
        "doc_id",
        "n_words",
        F.col("n_names").alias("n_base"),
        "first_word",
        "last_word",
        F.array_join("name_labels", ",").alias("base_labels"),
        F.array_join(F.sort_array(labels), ",").alias("labels"),
        F.when(F.col("n_names") > 0, 1.0).otherwise(F.coalesce(best, F.lit(0.0))).alias("score"),
        "notices",
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per page: how the web archive stores it, read back from the archive."""
    files = web_archive.write_archives(read_table(spark, data_dir, "pages"))
    page_id = F.regexp_extract(F.get("metadata", F.lit(0))["header"], r"page-id: (-?\d+)", 1)
    rows = web_archive.captures(files, with_payload=False).select(
        F.nullif(page_id, F.lit("")).cast("bigint").alias("page_id"),
        "response.payload_bytes",
        "response.payload_digest",
        "response.record_type",
    )
    originals = (
        rows.where("record_type = 'response'")
        .groupBy("payload_digest")
        .agg(F.min("page_id").alias("original"))
    )
    refers_to = F.when(F.col("record_type") == "revisit", F.col("original"))
    return rows.join(originals, "payload_digest", "left").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", refers_to.alias("refers_to")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: SimHash fingerprint and the smallest id of its near-duplicate group."""
    groups = simhash.near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=3, radius=3)
    fingerprint = F.lower(F.lpad(F.hex("bits"), 16, "0"))
    return groups.select("doc_id", fingerprint.alias("fingerprint"), "component_id")


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: where its token ids start, how many there are, and their checksum."""
    return token_digests(read_table(spark, data_dir, "documents"), default_tokenizer())


def token_digests(docs: DataFrame, tokenizer_file: str, by_id: bool = True) -> DataFrame:
    """Write the documents as token records, by id or in their order, and check what the files hold."""
    ids = token_records.read_token_records(token_records.write_token_records(docs, tokenizer_file, by_id=by_id))
    return ids.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: bytes removed as part of a 400-byte string found elsewhere, and a digest of the rest."""
    kept = repeated_passages.without_repeated_passages(read_table(spark, data_dir, "documents"), length=400)
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, with the item and its contained share."""
    return decontamination.matches(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: the language whose sample spells it most briefly, with its share of probability.

    A quarter of the documents, chosen by a checksum of the id, is held out.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang", held_out.alias("held_out"))
    return language_id.identify(docs, ~F.col("held_out")).select("doc_id", "held_out", "lang_pred", "score")


def fixed_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each language's phrases of two or three words that occur together most beyond chance."""
    return phrases.collocations(read_table(spark, data_dir, "documents"))
