"""Corpus jobs over a folder of tables: each reads its whole table and returns one row per document, page or vector."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import fresh_workspace
from ..sources.tables import read_table
from . import (curriculum, packing, piece_sampling, quality_model, quality_rules, secrets, set_join, token_alignment,
               token_counts, url_filter, vector_join, warc, whitening)

#: Texts of more tokens than this don't fit in one training sequence.
TOKEN_LIMIT = 4096


def piece_model() -> str:
    """The SentencePiece model in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def byte_level_model() -> str:
    """The byte-level BPE in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages as WARC archives, read them back and describe each page's record."""
    pages = read_table(spark, tables_dir, "pages")
    folder = fresh_workspace(spark, "archives")
    records = warc.read_archives(spark, warc.write_archives(pages, folder), folder)
    kind = pages.schema["page_id"].dataType
    return records.select(F.col("page").cast(kind).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                          F.col("refers_to").cast(kind).alias("refers_to"))


def similar_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and groups of embeddings with one label and a cosine of 0.98 or more."""
    return vector_join.similar_vectors(read_table(spark, tables_dir, "embeddings"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document as a factorisation machine judges it; a quarter of the labels is held out."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = quality_model.fitted(docs, labels.where(~held_out))
    return quality_model.scored(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", F.when(F.col("score") >= 0.7, 1).otherwise(0).alias("predicted"))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size of every document in bytes and in tokens, and whether it is over ``TOKEN_LIMIT``."""
    return (token_counts.token_counts(read_table(spark, tables_dir, "documents"), piece_model())
            .withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT))


def quality_rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict of the rule cascade for every document."""
    rows = quality_rules.judged(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return rows.select("document.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                       "base_failed", "kept")


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by its URL and those of its aliases."""
    return url_filter.judged_urls(read_table(spark, tables_dir, "pages"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of 0.9 or more between their three-word shingles."""
    return set_join.similar_texts(read_table(spark, tables_dir, "documents"), width=3, percent=90)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document holds secrets: counts of the fixed patterns, a digest of their places, and all places."""
    found = secrets.secret_spans(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    places = "concat_ws(',', transform({}, s -> concat_ws(':', s.kind, s.start, s.end)))"
    counts = [F.expr(f"CAST(size(filter(spans, s -> s.kind = '{kind}')) AS BIGINT)").alias(f"n_{kind}")
              for kind in ("assign", "access", "hex")]
    return found.select("document.doc_id", *counts,
                        F.sha2(F.expr(places.format("filter(spans, s -> s.kind <> 'random')")), 256).alias("base_sha256"),
                        F.expr(places.format("spans")).alias("spans"))


def sampled_encodings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One sampled segmentation of every document, and its number of pieces."""
    found = piece_sampling.sampled_pieces(read_table(spark, tables_dir, "documents"), piece_model())
    return found.select("doc_id", F.size("pieces").cast("long").alias("n_pieces"), "pieces")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mix of all sources takes, in training order."""
    plan = curriculum.curriculum(read_table(spark, tables_dir, "documents"), ["doc_id"])
    return (plan.select("document.doc_id", "size", "source_size", "target", "taken", "positions")
            .orderBy(F.try_element_at("positions", F.lit(1)).asc_nulls_last(), "doc_id"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding's coordinates in the 16 strongest components of all distinct embeddings, each with unit variance.

    ``deviation`` is null if it needs more than 64 bits.
    """
    found = whitening.whitened(read_table(spark, tables_dir, "embeddings"))
    return found.withColumn("deviation", F.col("deviation").try_cast("bigint"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where the pieces of every document lie in training sequences that all hold the same mix of sources."""
    pieces = packing.packed(read_table(spark, tables_dir, "documents"), byte_level_model())
    return pieces.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"),
                         F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def aligned_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of a byte-level BPE and of a SentencePiece model match in every document."""
    return token_alignment.linked_tokens(read_table(spark, tables_dir, "documents"), byte_level_model(), piece_model())
