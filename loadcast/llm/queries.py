"""The corpus operators applied to the tables of a folder.

Each function takes the session and a folder with ``documents``, ``pages``,
``labels``, ``benchmark`` and ``conversations`` as Parquet tables, and returns
the operator's result for every row. Tokenizer files are looked up in
``tokenizers``, by default the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcast.llm import (
    bpe, byte_bpe, chat, decontaminate, html_text, language, lines, phrases, quality, rules, simhash, tokens,
)

WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_50k.tiktoken"
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str, tokenizers: str | None = None) -> str:
    return os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], name)


def site_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document from its text and the record of its source and language section."""
    return quality.classify_quality(table(spark, folder, "documents"), table(spark, folder, "labels"),
                                    host=F.col("source"), path=F.col("lang"), language=F.col("lang"))


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Lines in, lines dropped and a digest of the rest, per document."""
    kept = lines.dedup_lines(table(spark, folder, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def page_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return html_text.extract_pages(table(spark, folder, "pages")).select("page_id", "url", "text", "n_chars")


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document."""
    return language.identify_languages(table(spark, folder, "documents")).select("doc_id", "held_out", "lang_pred", "score")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(table(spark, folder, "documents"))
    return found.select("doc_id", simhash.fingerprint_hex(F.col("fingerprint")).alias("fingerprint"), "component_id")


def token_totals(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Documents and tokens that every context limit keeps."""
    return tokens.length_table(table(spark, folder, "documents"), tokenizer_file(BYTE_RANKS, tokenizers))


def token_digests(docs: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """Token count, ids, and digests of ids and decoded text for every row of ``docs``."""
    found = bpe.round_trip(docs, tokenizer_file(WORD_VOCABULARY, tokenizers), keep=["doc_id"])
    return found.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                        bpe.ids_digest(F.col("token_ids")).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"), "token_ids")


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's tokens and of the text they decode to."""
    return token_digests(table(spark, folder, "documents")).drop("token_ids")


def repaired_chats(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation in the chat format, its roles repaired."""
    return chat.format_chats(table(spark, folder, "conversations"))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    return rules.apply_rules(table(spark, folder, "documents"), table(spark, folder, "labels"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document lies in passages of the benchmark, and of which items."""
    found = decontaminate.find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def byte_bpe_round_trip(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of every document's byte-level tokens and of the bytes they decode to."""
    found = byte_bpe.encode_documents(table(spark, folder, "documents").select("doc_id", "text"),
                                      tokenizer_file(MULTILINGUAL_RANKS, tokenizers), decoded="decoded")
    return found.select("doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words occur together far more often than apart."""
    return phrases.mine_collocations(table(spark, folder, "documents"))
