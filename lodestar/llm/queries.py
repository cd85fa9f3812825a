"""Jobs that apply each text operator to a whole table under a base folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.llm import (byte_bpe, fingerprints, html_text, language, mixing, packing, repetition, simhash,
                          substring_dedup, toxicity, warc)
from lodestar.llm.texts import held_out, read
from lodestar.session import run_folder


def vocabulary(path: str | None = None) -> dict[bytes, int]:
    """Ranks from ``path``, or from the 50k byte-level vocabulary in the folder ``TOKENIZER_DIR`` names."""
    return byte_bpe.read_ranks(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document a mix takes whose sources have weights 3, 1, 2 in turn."""
    docs = read(spark, base_dir, "documents").select("doc_id", "text", "source")
    return mixing.mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken", "source")


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive all pages as seekable WARC bundles, read the archives back and list their records."""
    pages = read(spark, base_dir, "pages").select(
        F.col("page_id").alias("record"), "url", F.encode("html", "UTF-8").alias("payload"))
    index = warc.write_bundles(pages, run_folder(spark, "warc"))
    return warc.read_records(index).select(
        F.col("record").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document, learnt from the labelled ones outside the held-out fifth."""
    docs = read(spark, base_dir, "documents")
    trees = language.train(docs.filter(~held_out(F.col("doc_id"))))
    rows = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text")
    return language.with_language(rows, trees).drop("text")


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = read(spark, base_dir, "pages").select("page_id", "url", "html")
    return html_text.with_main_text(pages).drop("html")


def labelled_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """A sample of texts with their toxicity label, from the documents outside the held-out fifth."""
    labels = read(spark, base_dir, "labels").filter(~held_out(F.col("doc_id")))
    return toxicity.draw_labelled(read(spark, base_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Probability that a document is toxic, for every document."""
    model = toxicity.train(labelled_documents(spark, base_dir))
    rows = read(spark, base_dir, "documents").select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text")
    return toxicity.with_toxicity(rows, model).drop("text")


def unrepeated_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without the passages that another document has already."""
    docs = read(spark, base_dir, "documents").select("doc_id", "text")
    return substring_dedup.without_repeated_passages(docs)


def token_digests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token count of every document and digests of its token ids and of what they decode to."""
    docs = read(spark, base_dir, "documents").select("doc_id", "text")
    return byte_bpe.with_tokens(docs, vocabulary(), check=True).select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), "decoded_sha256")


def edit_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprints of every document, before and after an edit of its last quarter, and how alike they are."""
    docs = read(spark, base_dir, "documents").select("doc_id", "text")
    return fingerprints.compare_with_edits(docs).select(
        "doc_id", "n_chars", F.sha2(F.encode("edited", "UTF-8"), 256).alias("edited_sha256"),
        "fingerprint", "edited_fingerprint", "near_edited", "near_next")


def repetition_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repetition measures of every document and whether it passes the rules."""
    docs = read(spark, base_dir, "documents").select("doc_id", "text")
    return repetition.with_repetition_rules(docs).drop("text")


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate group of every document."""
    docs = read(spark, base_dir, "documents").select("doc_id", "text")
    bits = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return simhash.near_duplicate_groups(docs).select("doc_id", bits.alias("fingerprint"), "component_id")


def packed_documents(spark: SparkSession, base_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Where each piece of every document lies in training sequences of 4096 tokens.

    ``tokenizer`` is a tokenizer's file; its default is the 49k word vocabulary in the folder ``TOKENIZER_DIR`` names.
    """
    docs = read(spark, base_dir, "documents").select("doc_id", "text")
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack_documents(docs, path).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
