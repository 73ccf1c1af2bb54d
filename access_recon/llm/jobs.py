"""Corpus jobs over stored tables: each takes a session and the tables' folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from access_recon.llm.decontamination import find_passages, hit_words
from access_recon.llm.exact_dedup import DigestIndex
from access_recon.llm.html_text import extract_main_text
from access_recon.llm.jaccard_join import near_duplicates
from access_recon.llm.language_id import identify_languages
from access_recon.llm.line_dedup import drop_repeated_lines
from access_recon.llm.mixing import mix_sources
from access_recon.llm.piece_tokens import encode_pieces
from access_recon.llm.samples import held_out
from access_recon.llm.sharding import assign_shards
from access_recon.llm.tables import scratch_path
from access_recon.llm.token_files import read_token_files, write_token_files
from access_recon.llm.toxicity import score_toxicity


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def byte_size(text: str = "text"):
    """UTF-8 bytes of a text and one for the separator after it; null has no bytes."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sixteen contiguous shards of near-equal bytes, in the order of doc_id."""
    docs = read(spark, tables_dir, "documents").select(
        "doc_id", byte_size().alias("bytes"), F.coalesce(F.crc32("text"), F.lit(0)).alias("text_crc32"))
    return (assign_shards(docs, ["doc_id", "text_crc32"], F.col("bytes"))
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                    F.lit(None).cast("int").alias("grown_shard")))


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document of each group of equal texts stays, by a fresh digest index."""
    index = DigestIndex(spark, f"text_digests_{uuid.uuid4().hex}", scratch_path(spark, "digest-index"))
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    copies = index.deduplicate(docs)
    index.close()
    return copies.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def cycled_weights(docs: DataFrame) -> DataFrame:
    """Weights 3, 1, 2 and again, over the sources by code point, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return docs.select("source").distinct().select(
        "source", F.element_at(F.array(F.lit(3), F.lit(1), F.lit(2)), place % 3 + 1).alias("weight"))


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of one and a half times the corpus takes from each document."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text", "source")
    return mix_sources(docs, cycled_weights(docs)).select("doc_id", "source", "size", "source_size", "target", "taken")


def benchmark_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document is verbatim benchmark text, and of which items."""
    found = find_passages(read(spark, tables_dir, "documents").select("doc_id", "text"),
                          read(spark, tables_dir, "benchmark"))
    items = F.array_sort(F.array_distinct(F.transform("matches", lambda m: m["item_id"].cast("string"))))
    return found.select("doc_id", F.col("n_words").cast("long").alias("n_words"), hit_words().alias("n_hit"),
                        F.size(items).cast("long").alias("n_items"),
                        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
                        (F.size("matches") > 0).alias("contaminated"))


def document_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token files of all documents, and what they hold of each document.

    ``tokenizer_dir`` (by default the environment's TOKENIZER_DIR) holds the
    tokenizer's file byte_bpe_50k.json.
    """
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        tokenizer_json = f.read()
    folder = scratch_path(spark, "token-files")
    parts = write_token_files(read(spark, tables_dir, "documents"), folder, tokenizer_json, end_id=2)
    return read_token_files(parts, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_pieces(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of each document's piece ids and of the text that they decode to.

    ``tokenizer_dir`` (by default the environment's TOKENIZER_DIR) holds the
    model file piece_bpe_32k.model.
    """
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        model = f.read()
    return encode_pieces(read(spark, tables_dir, "documents"), model).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of each document, learned from the documents not held out."""
    docs = read(spark, tables_dir, "documents")
    labels = docs.where(~held_out()).select("doc_id", F.col("lang").alias("label"))
    return identify_languages(docs.select("doc_id", "text"), labels).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score")


TOXIC_FROM = 0.3


def toxicity_labels(labels: DataFrame) -> DataFrame:
    """The labels that may be learned from: doc_id, label."""
    return labels.where(~held_out()).select("doc_id", F.col("toxic").alias("label"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of each document, learned from the labels not held out."""
    docs = read(spark, tables_dir, "documents")
    labels = toxicity_labels(read(spark, tables_dir, "labels"))
    return score_toxicity(docs.select("doc_id", "text"), labels).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article of each web page."""
    return extract_main_text(read(spark, tables_dir, "pages").select("page_id", "url", "html")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicate documents."""
    return near_duplicates(read(spark, tables_dir, "documents"))


def document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the lines that an earlier line repeats but for one letter."""
    return drop_repeated_lines(read(spark, tables_dir, "documents")).select("doc_id", "lines_removed", "text")
